"""Resolve dimension history into non-overlapping ranges, so that consumers can look up versions with a range join."""

from pyspark.sql import DataFrame

from starloom.functions.times import format_timestamp_micros
from starloom.operators.constraints import require_non_overlapping
from starloom.operators.validity import build_timeline
from starloom.plans.dimensions import Dimension
from starloom.schema.spec import Field, Table
from starloom.storage.warehouse import Draft, Release

_RANGE_FIELDS = (
    Field("range_no", "int"),
    Field("valid_from", "timestamp_ntz"),
    Field("valid_to", "timestamp_ntz"),
)


def get_repaired_table(dimension: Dimension) -> Table:
    """Return the table definition for a dimension's repaired ranges, each with all columns of its valid version."""
    table = dimension.table
    return Table(
        f"{table.name}_repaired",
        [*table.fields, *_RANGE_FIELDS],
        foreign_keys={table.primary_key: table},
    )


def repair_history(draft: Draft, dimension: Dimension) -> None:
    """Write one row per interval in which a version is the highest valid one for its key, then check for overlaps.

    Gaps are preserved. The original dimension is left unchanged because the facts reference it.
    """
    key = dimension.history.natural_key
    table = get_repaired_table(dimension)
    ranges = build_timeline(
        draft.read(dimension.table),
        key,
        [name for name in dimension.table.columns if name != key],
    )
    range_no_expr = (
        f"row_number() OVER (PARTITION BY {key} ORDER BY valid_from) AS range_no"
    )
    draft.replace(table, ranges.selectExpr("*", range_no_expr))
    require_non_overlapping(
        draft.read(table), key, "valid_from", "valid_to", table.name
    )


def read_repaired_ranges(release: Release, dimension: Dimension) -> DataFrame:
    """Read the repaired ranges with bounds as strings; ``trimmed`` flags bounds that differ from the version's."""
    return release.read(get_repaired_table(dimension)).selectExpr(
        *dimension.identity,
        "range_no",
        "version_no",
        *(
            f"{format_timestamp_micros(bound)} AS {bound}"
            for bound in ("valid_from", "valid_to")
        ),
        "valid_from != effective_date_from OR valid_to != effective_date_to AS trimmed",
    )
