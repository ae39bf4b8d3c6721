"""Watermark-based incremental extraction.

A watermark is the time of a table's last load, stored in an append-only log of ``table_name`` and
``update_dt``. Source rows have a ``last_update`` timestamp and, once soft-deleted, a ``deleted`` timestamp.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import (
    BEGINNING_OF_TIME,
    date_literal,
    timestamp_at,
    timestamp_array,
    time_literal,
)
from starloom.operators.frames import aggregate


def read_watermarks(
    log_df: DataFrame, table_names: Sequence[str]
) -> dict[str, datetime]:
    """Return the latest logged time for each table name (exact match), defaulting to ``BEGINNING_OF_TIME``."""
    latest_df = aggregate(
        log_df.filter(F.col("table_name").isin(list(table_names))),
        ["table_name"],
        "max(update_dt)",
    )
    return dict.fromkeys(table_names, BEGINNING_OF_TIME) | dict(latest_df.collect())


def build_log_entries(
    spark: SparkSession, table_names: Sequence[str], *load_times: datetime
) -> DataFrame:
    """Build one watermark log row per table and load time."""
    loads_df = spark.sql(f"SELECT explode({timestamp_array(load_times)}) AS update_dt")
    return loads_df.select(
        F.explode(F.lit(list(table_names))).alias("table_name"), "update_dt"
    )


def changed_after_expr(watermark: str) -> str:
    """Return a predicate for rows updated or soft-deleted strictly after the SQL timestamp expression ``watermark``."""
    return f"(last_update > {watermark} OR (deleted IS NOT NULL AND deleted > {watermark}))"


def filter_changes_since(
    df: DataFrame, watermark: datetime, change_date_column: str | None = None
) -> DataFrame:
    """Return the rows changed after the watermark; future-dated rows are picked up by every load.

    Spark cannot skip Parquet data by wall-clock timestamp. The optional ``change_date_column`` holds the date of
    the later of a row's timestamps, or null, and lets the scan prune partitions and row groups from earlier days.
    """
    if change_date_column:
        df = df.filter(
            f"{change_date_column} >= {date_literal(watermark.date())} OR {change_date_column} IS NULL"
        )
    return df.filter(changed_after_expr(time_literal(watermark)))


def filter_changes_by_run(
    snapshots_df: DataFrame, watermarks: Sequence[datetime]
) -> DataFrame:
    """Apply ``filter_changes_since`` for multiple loads in one scan; rows with ``run_no`` n use the n-th watermark."""
    return snapshots_df.filter(changed_after_expr(timestamp_at(watermarks, "run_no")))
