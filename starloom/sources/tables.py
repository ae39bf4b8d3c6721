"""Access to the source tables by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.schema.spec import Field, Table
from starloom.schema.staging import (
    CHANGE_EXTRACTS,
    PAYMENT,
    SOURCE_TABLES,
    WATERMARK_LOG,
)

EXPORT_LINES = Table(
    "export_lines",
    [
        Field("line_id", "bigint"),
        Field("batch_id", "bigint"),
        Field("table_name", "string"),
        Field("raw_line", "string", nullable=True),
    ],
)

SOURCE_SCHEMAS = {
    **{table.bare_name: table.ddl for table in SOURCE_TABLES},
    **{
        f"{table.bare_name}_snapshots": f"{table.ddl}, snapshot_ts timestamp_ntz"
        for table in CHANGE_EXTRACTS
    },
    "load_log": WATERMARK_LOG.ddl,
    "export_lines": EXPORT_LINES.ddl,
    "manual_payment": PAYMENT.ddl,
}


class Sources:
    """Source tables indexed by name, e.g. ``sources["rental"]``. Each is loaded by ``load_table`` on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            # Threads racing to load a table all get the same DataFrame, so they share any metadata cached for it.
            self._opened.setdefault(name, self._open_table(name))
        return self._opened[name]

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        base_path: str,
        file_format: str = "parquet",
        change_day: str | None = None,
        **options: str,
    ) -> Sources:
        """Read sources from files or directories named ``<table>.<file_format>``, using their declared schemas.

        ``change_day`` names an extra date column, possibly a partition column, on the inventory and staff tables.
        """
        schemas = dict(SOURCE_SCHEMAS)
        if change_day:
            schemas |= {
                table.bare_name: f"{table.ddl}, {change_day} date"
                for table in CHANGE_EXTRACTS
            }
        return cls(
            lambda name: spark.read.load(
                f"{base_path}/{name}.{file_format}",
                file_format,
                schemas[name],
                **options,
            )
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, namespace: str) -> Sources:
        """Read sources from tables or views in a catalog namespace; staging casts them to the declared types."""
        return cls(lambda name: spark.table(f"{namespace}.{name}"))

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a new ``Sources`` with the named tables overridden by the given DataFrames."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self[name]
        )
