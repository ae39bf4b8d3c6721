"""Ingest text files for a single table, accepting or quarantining each line individually."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.parsing import is_text_type, parse_value, matches_type_format
from starloom.ingest.lines import typed_column_exprs, with_validation_errors
from starloom.operators.skew import lookup_join
from starloom.schema.spec import Field, Table
from starloom.session import run_concurrently
from starloom.storage.warehouse import Draft, Release

_STATUS_EXPR = """CASE
    WHEN line_id IS NULL OR array_contains(faults.problem, 'malformed') THEN 'malformed'
    WHEN array_contains(faults.problem, 'missing') THEN 'missing'
    WHEN size(faults) > 0 THEN 'invalid'
    ELSE 'ok'
END"""


INGESTED_FILES = Table(
    "ingest.files", [Field("table_name", "string"), Field("file", "string")]
)
"""Log of ingested files, each identified by its path, size and modification time."""

_FILE_ID_EXPR = """concat_ws(' ', _metadata.file_path, _metadata.file_size, unix_millis(_metadata.file_modification_time))
    AS file"""


def get_source_fields(table: Table) -> list[Field]:
    """Return the table's fields as they appear in the source data, with arrays typed as strings."""
    return [
        replace(field, type="string") if is_text_type(field.type) else field
        for field in table.fields
    ]


def get_ingest_table(table: Table) -> Table:
    """Return the target table for valid lines from the table's files."""
    return Table(
        f"ingest.{table.bare_name}",
        [Field("line_id", "bigint"), *get_source_fields(table)],
    )


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table, which stores invalid lines with their raw text."""
    fields = [
        Field("line_id", "bigint", nullable=True),
        Field("status", "string"),
        Field("text", "string"),
    ]
    return Table(f"quarantine.{table.bare_name}_lines", fields)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files into ``file`` and ``text`` columns, splitting each line into ``line_id`` and ``raw_line``.

    Each line starts with its id and a tab, and ends with a line feed. Uncompressed files of any size are read in parallel.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        _FILE_ID_EXPR, "value AS text", r"split(value, '\t', 2) AS parts"
    )
    line_id = f"if({matches_type_format('parts[0]', 'bigint')}, {parse_value('parts[0]', 'bigint')}, NULL)"
    return lines.selectExpr(
        "file", "text", f"{line_id} AS line_id", "get(parts, 1) AS raw_line"
    )


def ingest_files(draft: Draft, path: str, table: Table) -> None:
    """Append each line of the files at ``path`` to the ingest or quarantine table, skipping already ingested files.

    A quarantined line's ``status`` is ``malformed``, ``missing`` or ``invalid``, in that order of precedence.
    """
    source_files = (
        draft.spark.read.format("binaryFile")
        .load(path)
        .selectExpr(f"'{table.bare_name}' AS table_name", _FILE_ID_EXPR)
    )
    new_files = draft.append(
        INGESTED_FILES,
        source_files.join(
            draft.read(INGESTED_FILES), source_files.columns, "left_anti"
        ),
    )
    lines = lookup_join(read_raw_lines(draft.spark, path), new_files, "file")
    validated_lines = with_validation_errors(lines, [table]).selectExpr(
        "*", f"{_STATUS_EXPR} AS status"
    )
    valid_rows = validated_lines.filter("status = 'ok'").selectExpr(
        "line_id", *typed_column_exprs(table)
    )
    run_concurrently(
        draft.spark,
        partial(draft.append, get_ingest_table(table), valid_rows),
        partial(
            draft.append,
            get_quarantine_table(table),
            validated_lines.filter("status != 'ok'"),
        ),
    )


def get_line_statuses(release: Release, table: Table) -> DataFrame:
    """Return each ingested line's ``status``, with typed columns populated for ``ok`` lines."""
    valid_rows = release.read(get_ingest_table(table)).selectExpr(
        "line_id", "'ok' AS status", *table.columns
    )
    return valid_rows.unionByName(
        release.read(get_quarantine_table(table)).drop("text"), allowMissingColumns=True
    )
