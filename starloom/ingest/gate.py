"""All-or-nothing batch loading: a single invalid line rejects its entire batch."""

from functools import partial

from pyspark.sql import DataFrame

from starloom.ingest.files import get_source_fields
from starloom.ingest.lines import (
    SOURCE_TABLES,
    typed_column_exprs,
    with_validation_errors,
    with_split_fields,
)
from starloom.operators.frames import aggregate, union_all
from starloom.operators.skew import lookup_join
from starloom.schema.spec import Field, Table
from starloom.session import run_concurrently
from starloom.sources.tables import EXPORT_LINES
from starloom.storage.scratch import materialize
from starloom.storage.warehouse import Draft, Release

BATCHES = Table(
    "delivery.batches",
    [
        Field("batch_id", "bigint"),
        Field("line_count", "bigint"),
        Field("bad_lines", "bigint"),
        Field("first_bad_line", "bigint", nullable="accepted"),
        Field("accepted", "boolean"),
    ],
)

REJECTED_LINES = Table(
    "quarantine.export_lines",
    [
        *EXPORT_LINES.fields,
        Field(
            "faults",
            "array<struct<column_name:string,problem:string,raw_value:string,max_length:int>>",
        ),
    ],
)


def get_accepted_table(table: Table) -> Table:
    """Return the target table for a source table's rows from accepted batches."""
    lineage_fields = [Field("batch_id", "bigint"), Field("line_id", "bigint")]
    return Table(
        f"delivery.{table.bare_name}", [*lineage_fields, *get_source_fields(table)]
    )


def validate_and_load_batches(draft: Draft, lines: DataFrame) -> None:
    """Append valid batches to the typed tables and quarantine the rest with their validation errors.

    Already processed batches are skipped, so a corrected batch needs a new ``batch_id``.
    """
    batch_statuses = aggregate(
        with_validation_errors(lines).selectExpr(
            "batch_id", "if(size(faults) > 0, line_id, NULL) AS bad_line"
        ),
        ["batch_id"],
        "count(*) AS line_count",
        "count(bad_line) AS bad_lines",
        "min(bad_line) AS first_bad_line",
        "count(bad_line) = 0 AS accepted",
    )
    new_batches = materialize(
        batch_statuses.join(draft.read(BATCHES), "batch_id", "left_anti")
    )
    # Partition by destination so that each line is read only once across the seven writes below.
    routed_lines = materialize(
        lookup_join(
            lines, new_batches.select("batch_id", "accepted"), "batch_id"
        ).selectExpr(
            *lines.columns, "if(accepted, table_name, 'quarantine') AS destination"
        ),
        partition_by=["destination"],
    )

    def load_table(table: Table) -> None:
        rows = with_split_fields(
            routed_lines.filter(f"destination = '{table.bare_name}'")
        )
        draft.append(
            get_accepted_table(table),
            rows.selectExpr("batch_id", "line_id", *typed_column_exprs(table)),
        )

    run_concurrently(
        draft.spark,
        partial(draft.append, BATCHES, new_batches),
        partial(
            draft.append,
            REJECTED_LINES,
            with_validation_errors(routed_lines.filter("destination = 'quarantine'")),
        ),
        *(partial(load_table, table) for table in SOURCE_TABLES),
    )


def get_batch_statuses(release: Release) -> DataFrame:
    """Return each batch's validation status, with ``loaded_rows`` counted from the typed tables."""
    loaded_rows = union_all(
        release.read(get_accepted_table(table)).select("batch_id")
        for table in SOURCE_TABLES
    )
    row_counts = aggregate(loaded_rows, ["batch_id"], "count(*) AS loaded_rows")
    return (
        release.read(BATCHES)
        .join(row_counts, "batch_id", "left")
        .fillna({"loaded_rows": 0})
    )
