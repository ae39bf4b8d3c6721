"""Export tables for external consumers, each as a plain Parquet directory at a fixed path."""

from pyspark.sql import DataFrame

from starloom.schema.spec import Table
from starloom.storage.files import Folder
from starloom.storage.warehouse import write_validated

BACKUP_SUFFIX = "_replaced"
"""Directory alongside the exports that holds superseded versions until a retention job expires them."""


def export_table(df: DataFrame, table: Table, location: str) -> DataFrame:
    """Overwrite ``<location>/<table.name>`` with ``df`` and return a DataFrame that reads the export.

    Data is written to a temporary directory and renamed into place, so a failed write leaves the previous
    export intact.
    """
    spark = df.sparkSession
    root = Folder(spark, location)
    temp_path = root.reserve(f"_pending/{table.name}-")
    try:
        write_validated(df, table, f"{root.path}/{temp_path}")
        if root.exists(table.name):
            root.move(table.name, root.reserve(f"{BACKUP_SUFFIX}/{table.name}-"))
        root.move(temp_path, table.name)
    finally:
        root.remove(temp_path)
    return spark.read.schema(table.ddl).parquet(f"{root.path}/{table.name}")
