r"""Validate and parse raw lines against their table schemas, without a shuffle.

A ``raw_line`` holds a table's columns in order, separated by tabs, with no quoting or trimming; ``\N``
is null. A validation error is a struct of ``column_name``, ``problem``, ``raw_value`` and the column's
``max_length``, where ``problem`` is one of these error types:

- ``malformed``: the line is null, its table is unknown, or it has the wrong number of fields;
- ``missing``: a required column is null;
- ``too_long``: a string exceeds its column width, ignoring trailing spaces;
- ``unreadable`` or ``out_of_range``: a number is unparseable, or overflows its type;
- ``bad_time``: a timestamp is unparseable, or is not a valid date and time.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from starloom.functions.parsing import (
    NULL_FIELD,
    is_numeric_type,
    is_text_type,
    fast_path_pattern,
    parse_value,
    matches_type_format,
)
from starloom.operators.constraints import unpadded_length_expr
from starloom.operators.frames import aggregate
from starloom.schema.spec import Field, Table
from starloom.schema.staging import ADDRESS, FILM, INVENTORY, PAYMENT, RENTAL, STAFF

SOURCE_TABLES = (FILM, INVENTORY, STAFF, RENTAL, PAYMENT, ADDRESS)
ERROR_TYPES = (
    "malformed",
    "missing",
    "too_long",
    "unreadable",
    "out_of_range",
    "bad_time",
)


def with_split_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array column by splitting ``raw_line`` on tabs."""
    return lines.selectExpr("*", r"split(raw_line, '\t', -1) AS fields")


def _build_field_checks(field: Field, text: str) -> list[tuple[str, str | None]]:
    """Return ``(condition, error type)`` pairs for a field's raw text. The first matching condition applies."""
    checks = [(f"{text} = {NULL_FIELD}", None if field.nullable else "missing")]
    if field.width:
        checks.append((f"{unpadded_length_expr(text)} > {field.width}", "too_long"))
    if not is_text_type(field.type):
        format_error, range_error = (
            ("unreadable", "out_of_range")
            if is_numeric_type(field.type)
            else ("bad_time", "bad_time")
        )
        checks.append((f"NOT {matches_type_format(text, field.type)}", format_error))
        checks.append((f"{parse_value(text, field.type)} IS NULL", range_error))
    return checks


def _build_error_struct(
    column_name: str, error_type: str, raw_value: str, max_length: int | None
) -> str:
    return (
        f"named_struct('column_name', CAST({column_name} AS STRING), 'problem', {error_type},"
        f" 'raw_value', CAST({raw_value} AS STRING), 'max_length', CAST({max_length or 'NULL'} AS INT))"
    )


def _build_column_errors(table: Table, problems: Collection[str]) -> list[str]:
    """Build an error struct for each column that ``problems`` can apply to, with a null ``problem`` if none occurs."""
    error_structs = []
    for position, field in enumerate(table.fields):
        text = f"fields[{position}]"
        checks = [
            (condition, f"'{error_type}'" if error_type in problems else None)
            for condition, error_type in _build_field_checks(field, text)
        ]
        while checks and checks[-1][1] is None:
            checks.pop()
        if checks:
            cases = " ".join(
                f"WHEN {condition} THEN {error_type or 'NULL'}"
                for condition, error_type in checks
            )
            error_structs.append(
                _build_error_struct(
                    f"'{field.name}'", f"CASE {cases} END", text, field.width
                )
            )
    return error_structs


def _fast_path_condition(table: Table) -> str:
    """Build a single regex predicate that accepts nearly all valid lines, so they can skip the per-field checks."""
    field_patterns = (
        f"({fast_path_pattern(field.type, field.width)}"
        + (r"|\\N)" if field.nullable else ")")
        for field in table.fields
    )
    pattern = r"\t".join(field_patterns)
    return rf"(table_name = '{table.bare_name}' AND raw_line RLIKE r'\A{pattern}\z')"


def with_validation_errors(
    lines: DataFrame,
    tables: Sequence[Table] = SOURCE_TABLES,
    problems: Collection[str] = ERROR_TYPES,
) -> DataFrame:
    """Add ``fields`` and ``faults`` columns, validating each line against the schema named by its ``table_name``.

    Only the error types listed in ``problems`` are reported.
    """
    table_cases = " ".join(
        f"WHEN table_name = '{table.bare_name}' AND size(fields) = {len(table.fields)} THEN array({', '.join(column_errors)})"
        for table in tables
        if (column_errors := _build_column_errors(table, problems))
    )
    malformed_error = _build_error_struct(
        "NULL",
        "'malformed'" if "malformed" in problems else "CAST(NULL AS STRING)",
        "NULL",
        None,
    )
    errors_expr = f"filter(CASE {table_cases} ELSE array({malformed_error}) END, fault -> fault.problem IS NOT NULL)"
    matches_fast_path = " OR ".join(map(_fast_path_condition, tables))
    return with_split_fields(lines).selectExpr(
        "*", f"if({matches_fast_path}, array(), {errors_expr}) AS faults"
    )


def explode_validation_errors(lines: DataFrame, *problems: str) -> DataFrame:
    """Return one row per validation error of the given types, with the line's columns followed by the error's."""
    # With a plain ``inline``, Spark would infer a filter on ``faults`` and validate every line twice.
    errors = with_validation_errors(lines, problems=problems).selectExpr(
        *lines.columns, "inline_outer(faults)"
    )
    return errors.filter("problem IS NOT NULL")


def typed_column_exprs(table: Table) -> list[str]:
    """Return ``selectExpr`` expressions that cast a valid line's ``fields`` to the table's columns. Arrays stay strings."""
    return [
        f"{parse_value(f'get(fields, {i})', field.type)} AS {field.name}"
        for i, field in enumerate(table.fields)
    ]


def parse_valid_rows(lines: DataFrame, table: Table) -> DataFrame:
    """Return the ``line_id`` and typed columns of the table's valid lines."""
    validated_lines = with_validation_errors(
        lines.filter(f"table_name = '{table.bare_name}'"), [table]
    )
    return validated_lines.filter("size(faults) = 0").selectExpr(
        "line_id", *typed_column_exprs(table)
    )


def get_latest_rows(
    lines: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Return the typed ``columns`` of the latest valid line per key, where the key is the first of ``columns``."""
    key, *value_columns = columns
    latest = aggregate(
        parse_valid_rows(lines, table),
        [key],
        f"max_by(struct({', '.join(value_columns)}), line_id) AS latest",
    )
    return latest.select(key, "latest.*")
