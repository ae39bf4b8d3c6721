"""Load the staging layer."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import time_literal
from starloom.operators.watermarks import (
    changed_after_expr,
    filter_changes_since,
    build_log_entries,
    read_watermarks,
)
from starloom.schema.spec import Table
from starloom.schema.staging import CHANGE_EXTRACTS, SOURCE_TABLES, WATERMARK_LOG
from starloom.session import run_concurrently
from starloom.sources.tables import Sources
from starloom.storage.warehouse import Draft, Release, Warehouse


def get_watermark(release: Release, table: Table) -> datetime:
    """Return the timestamp up to which the table's changes have been staged."""
    return read_watermarks(release.read(WATERMARK_LOG), [table.name])[table.name]


def log_load(draft: Draft, names: Sequence[str], run_ts: datetime) -> None:
    """Append ``run_ts`` to the watermark log for each table name."""
    draft.append(WATERMARK_LOG, build_log_entries(draft.spark, names, run_ts))


def seed_watermark_log(warehouse: Warehouse, load_log: DataFrame) -> None:
    """Initialize the watermark log from earlier loads' ``load_log``, unless the warehouse already has one."""
    if WATERMARK_LOG.name not in warehouse.release().table_names:
        warehouse.replace(WATERMARK_LOG, load_log)


def stage(
    draft: Draft,
    sources: Sources,
    run_ts: datetime,
    tables: Sequence[Table] = SOURCE_TABLES,
    change_day: str | None = None,
) -> None:
    """Overwrite the given staging tables concurrently, without a shuffle.

    Inventory and staff are extracted incrementally from their published watermarks, and ``run_ts`` is
    logged for them even if no rows changed. Tables already written to a resumed draft are skipped.
    See ``filter_changes_since`` for ``change_day``.
    """

    def stage_table(table: Table) -> None:
        source_df = sources[table.bare_name]
        if table in CHANGE_EXTRACTS:
            source_df = filter_changes_since(
                source_df, get_watermark(draft.base, table), change_day
            )
        draft.replace(table, source_df)

    tasks = [
        partial(stage_table, table) for table in tables if not draft.has_written(table)
    ]
    names_to_log = [table.name for table in tables if table in CHANGE_EXTRACTS]
    if names_to_log and draft.has_written(WATERMARK_LOG):
        watermarks = read_watermarks(draft.read(WATERMARK_LOG), names_to_log)
        names_to_log = [name for name in names_to_log if watermarks[name] < run_ts]
    if names_to_log:
        tasks.append(partial(log_load, draft, names_to_log, run_ts))
    run_concurrently(draft.spark, *tasks)


def stage_with_lookback(
    draft: Draft,
    table: Table,
    current_df: DataFrame,
    previous_df: DataFrame,
    run_ts: datetime,
    lookback: timedelta,
) -> DataFrame:
    """Stage changes since the watermark minus ``lookback`` to capture late-arriving rows.

    ``previous_df`` is the source snapshot from the previous load; rows unchanged since then are not
    restaged. Returns the staged rows, with ``is_late`` flagging those the watermark alone would have missed.
    """
    watermark = get_watermark(draft.base, table)
    candidates_df = filter_changes_since(current_df, watermark - lookback).alias("now")
    # Identical rows pass the same filter, so the previous snapshot can be filtered before the anti join.
    recent_previous_df = filter_changes_since(previous_df, watermark - lookback).alias(
        "seen"
    )
    join_condition = " AND ".join(
        f"now.{column} <=> seen.{column}" for column in table.columns
    )
    run_concurrently(
        draft.spark,
        lambda: draft.replace(
            table,
            candidates_df.join(recent_previous_df, F.expr(join_condition), "left_anti"),
        ),
        lambda: log_load(draft, [table.name], run_ts),
    )
    return draft.read(table).selectExpr(
        "*", f"NOT {changed_after_expr(time_literal(watermark))} AS is_late"
    )


def read_staged_sources(release: Release) -> Sources:
    """Return the staging tables keyed by source table name."""
    tables = {table.bare_name: table for table in SOURCE_TABLES}
    return Sources(lambda name: release.read(tables[name]))
