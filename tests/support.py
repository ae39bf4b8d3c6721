"""Helpers for building small test inputs and comparing job output with reference SQL."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.session import build_session
from starloom.sources.tables import SOURCE_SCHEMAS, Sources
from starloom.storage.warehouse import Release

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

at = datetime.fromisoformat


def build_local_session() -> SparkSession:
    """Build a local Spark session in a time zone with daylight saving, which must not affect any result."""
    spark = build_session(
        "starloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_dir(scale_factor: str) -> str:
    """Return the directory of sample source tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def to_local_path(uri: str) -> Path:
    """Convert a file URI to a local path."""
    return Path(unquote(urlparse(uri).path))


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def make_sources(spark: SparkSession, **tables: list[tuple]) -> Sources:
    """Build ``Sources`` from the given rows. Unspecified tables are empty."""
    return Sources(
        lambda name: make_df(spark, SOURCE_SCHEMAS[name], tables.get(name, []))
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_rows_written(before: Release, after: Release) -> int:
    """Count the rows in files added between two releases, asserting that no files were removed."""
    files_before, files_after = (
        {
            file
            for name in release.table_names
            for file in release.read_named(name).inputFiles()
        }
        for release in (before, after)
    )
    assert files_before <= files_after
    return sum(
        pq.read_metadata(to_local_path(file)).num_rows
        for file in files_after - files_before
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def query_duckdb(source_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the Parquet files in ``source_dir`` and the given Arrow tables."""
    with duckdb.connect() as connection:
        for file in Path(source_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def query_duckdb_rows(source_dir: str, sql: str, **tables: pa.Table) -> list[tuple]:
    """Return the result of ``query_duckdb`` as a list of tuples."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in query_duckdb(source_dir, sql, **tables).columns
            )
        )
    )


def _normalize_for_comparison(table: pa.Table) -> tuple[Counter, list[float]]:
    """Return a multiset of rows without their float columns, and the floats in sorted row order with nulls as -inf."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    row_keys = [
        repr(tuple(row.values()))
        for row in table.drop_columns(float_columns).to_pylist()
    ]
    sorted_rows = sorted(
        zip(
            row_keys,
            *(table[name].fill_null(-math.inf).to_pylist() for name in float_columns),
        )
    )
    return Counter(row_keys), [value for row in sorted_rows for value in row[1:]]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def assert_matches_sql(
    result_df: DataFrame,
    sql: str,
    source_dir: str,
    unique_key_column: str | None = None,
    **tables: pa.Table,
) -> None:
    """Assert that the schema and rows of ``result_df`` match the SQL result.

    ``unique_key_column`` names an extra column that is only checked for unique, non-null values.
    """
    actual = result_df.toArrow()
    expected = query_duckdb(source_dir, sql, **tables)
    if unique_key_column:
        assert len(actual[unique_key_column].drop_null().unique()) == len(actual)
        actual = actual.drop_columns(unique_key_column)
    assert _get_column_types(actual) == _get_column_types(expected)
    (actual_rows, actual_floats), (expected_rows, expected_floats) = (
        _normalize_for_comparison(actual),
        _normalize_for_comparison(expected),
    )
    extra_rows = actual_rows - expected_rows
    missing_rows = expected_rows - actual_rows
    assert (sorted(extra_rows)[:3], sorted(missing_rows)[:3]) == ([], [])
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9)
