"""Validation and load jobs for the ``export_lines`` table in ``source_dir``.

The three ``check_*`` jobs skip lines that do not match the layout of a known table.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.ingest.gate import validate_and_load_batches, get_batch_statuses
from starloom.ingest.lines import explode_validation_errors, parse_valid_rows
from starloom.operators.constraints import conform_to_schema, unpadded_length_expr
from starloom.operators.scd2 import format_validity_bounds
from starloom.schema.core import VALIDITY_FIELDS
from starloom.schema.spec import Field, Table
from starloom.schema.staging import STAFF
from starloom.sources.tables import Sources
from starloom.storage.warehouse import Warehouse

STAFF_WITH_VALIDITY = Table(
    "ingest.staff_with_validity",
    [Field("line_id", "bigint"), *STAFF.fields, *VALIDITY_FIELDS],
)


def _read_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources.in_folder(spark, source_dir)["export_lines"]


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report null values in required fields.

    Returns one row per line and column.
    """
    return explode_validation_errors(
        _read_export_lines(spark, source_dir), "missing"
    ).select("line_id", "column_name", "batch_id", "table_name")


def check_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report strings that exceed their column's maximum length, ignoring trailing spaces.

    Returns one row per line and column, with the maximum and actual length in code points.
    """
    return explode_validation_errors(
        _read_export_lines(spark, source_dir), "too_long"
    ).selectExpr(
        "line_id",
        "column_name",
        "table_name",
        "max_length",
        f"{unpadded_length_expr('raw_value')} AS actual_length",
    )


def check_numeric_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report numbers that are unparseable or out of range for their column.

    Returns one row per line and column, with the raw value.
    """
    errors = explode_validation_errors(
        _read_export_lines(spark, source_dir), "unreadable", "out_of_range"
    )
    return errors.select("line_id", "column_name", "table_name", "raw_value", "problem")


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform raw staff lines to an SCD Type 2 schema.

    Padded names are truncated to the column width, and the validity columns, which the source never
    provides, get their defaults. Returns one row per valid line.
    """
    return format_validity_bounds(
        conform_to_schema(
            parse_valid_rows(_read_export_lines(spark, source_dir), STAFF),
            STAFF_WITH_VALIDITY,
        )
    )


def export_batch_gate(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load fully valid batches and quarantine any batch with an invalid line, preventing partial loads.

    Batches already recorded in the warehouse at ``location`` are skipped. Returns one row per batch with
    its validation status.
    """
    warehouse = Warehouse(spark, location)
    with warehouse.draft() as draft:
        validate_and_load_batches(draft, _read_export_lines(spark, source_dir))
    return get_batch_statuses(warehouse.release())
