"""Cast DataFrames to a declared table schema and validate its constraints."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.operators.frames import aggregate, union_all
from starloom.schema.spec import Field, Table

MAX_EXAMPLE_KEYS = 10
"""Maximum example keys per constraint in an error message. ``ConstraintViolation.offenders`` has the full list."""


class ConstraintViolation(Exception):
    """Raised when rows violate declared constraints.

    Attributes:
        counts: number of violating rows per constraint, or of violating key values for a key constraint.
        examples: the first few violating values for each violated key constraint.
        offenders: for key violations, all violating keys, with columns ``table_name``, ``constraint``,
            ``key`` (the values as strings) and ``row_count``.
    """

    def __init__(
        self,
        table: str,
        counts: dict[str, int],
        examples: dict[str, list] | None = None,
        offenders: DataFrame | None = None,
    ):
        self.table = table
        self.counts = counts
        self.examples = examples or {}
        self.offenders = offenders
        details = (
            f"{name} has {count} violation(s)"
            + (f", such as {self.examples[name]}" if name in self.examples else "")
            for name, count in counts.items()
        )
        super().__init__(f"{table}: {'; '.join(details)}")

    def write_report(self, path: str) -> None:
        """Write ``offenders`` to Parquet so that it stays readable after the source data is removed."""
        self.offenders.write.parquet(path)
        self.offenders = self.offenders.sparkSession.read.parquet(path)
        self.args = (f"{self}; all keys are listed in {path}",)


def unpadded_length_expr(string_expr: str) -> str:
    """Return SQL for the length in code points, ignoring trailing spaces since they may be truncated to fit a width."""
    return f"length(rtrim({string_expr}))"


def _select_with_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Select only the declared columns, filling in missing ones with their defaults."""
    input_columns = set(df.columns)
    if missing_columns := [
        field.name
        for field in table.fields
        if field.name not in input_columns and field.default is None
    ]:
        raise ValueError(f"{table.name}: the rows lack {', '.join(missing_columns)}")
    return df.selectExpr(
        *(
            f.name if f.name in input_columns else f"{f.default} AS {f.name}"
            for f in table.fields
        )
    )


def _cast_expr(field: Field) -> str:
    cast_expr = f"try_cast({field.name} AS {field.type})"
    return f"left({cast_expr}, {field.width})" if field.width else cast_expr


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns, applying type casts, width truncation and defaults for missing columns.

    Constraints are not validated, and values that cannot be cast become null; see ``checked_rows``.
    """
    return _select_with_defaults(df, table).selectExpr(
        *(f"{_cast_expr(field)} AS {field.name}" for field in table.fields)
    )


def build_violation_conditions(
    table: Table, input_types: dict[str, str]
) -> dict[str, str]:
    """Map each row-level constraint to a SQL condition that is true for input rows that violate it."""
    conditions = {}
    for field in table.fields:
        if field.nullable is not True:
            exemption_clause = f" AND NOT ({field.nullable})" if field.nullable else ""
            conditions[f"not_null({field.name})"] = (
                f"{field.name} IS NULL{exemption_clause}"
            )
        if field.width:
            conditions[f"width({field.name})"] = (
                f"{unpadded_length_expr(field.name)} > {field.width}"
            )
        if input_types[field.name] != field.type:
            conditions[f"range({field.name})"] = (
                f"{field.name} IS NOT NULL AND {_cast_expr(field)} IS NULL"
            )
    return conditions


@contextmanager
def checked_rows(df: DataFrame, table: Table) -> Iterator[DataFrame]:
    """Yield the conformed DataFrame for the caller to write, then raise if a row-level constraint was violated.

    Not-null, width and numeric range violations are counted during the write, so no extra scan is needed.
    """
    with_defaults = _select_with_defaults(df, table)
    conditions = build_violation_conditions(table, dict(with_defaults.dtypes))
    observation = Observation()
    count_exprs = ", ".join(
        f"count_if({condition})" for condition in conditions.values()
    )
    yield conform_to_schema(
        with_defaults.observe(observation, F.expr(f"struct({count_exprs}) AS counts")),
        table,
    )
    counts = {
        name: count
        for name, count in zip(conditions, observation.get["counts"])
        if count
    }
    if counts:
        raise ConstraintViolation(table.name, counts)


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the key values that occur in more than one row, with their ``row_count``."""
    return aggregate(df, key_columns, "count(*) AS row_count").filter("row_count > 1")


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null ``foreign_key`` values that are missing from the parent, with their ``row_count``.

    The child is aggregated before the join, so a hot key is reduced to one row. The parent should have
    roughly one row per key.
    """
    key_counts = aggregate(
        child.filter(f"{foreign_key} IS NOT NULL"),
        [foreign_key],
        "count(*) AS row_count",
    )
    return key_counts.join(
        parent.selectExpr(f"{parent_key} AS {foreign_key}"), foreign_key, "left_anti"
    )


def _raise_violation(table: str, violations: dict[str, DataFrame]) -> None:
    counts = {name: keys.count() for name, keys in violations.items()}
    examples = {
        name: [row[0] for row in keys.orderBy(keys.columns[0]).take(MAX_EXAMPLE_KEYS)]
        for name, keys in violations.items()
    }
    report_df = union_all(
        keys.selectExpr(
            f"'{table}' AS table_name",
            f"'{name}' AS constraint",
            f"array({', '.join(f'CAST({column} AS STRING)' for column in keys.columns[:-1])}) AS key",
            "row_count",
        )
        for name, keys in violations.items()
    )
    raise ConstraintViolation(table, counts, examples, report_df)


def require_unique(df: DataFrame, key_columns: Sequence[str], table: str) -> None:
    """Raise ``ConstraintViolation`` for ``table`` if ``df`` has duplicate keys."""
    duplicates = find_duplicate_keys(df, key_columns)
    if not duplicates.isEmpty():
        _raise_violation(table, {f"unique({', '.join(key_columns)})": duplicates})


def require_non_overlapping(
    df: DataFrame, key: str, start_col: str, end_col: str, table: str
) -> None:
    """Raise ``ConstraintViolation`` for ``table`` if two half-open ranges with the same ``key`` overlap."""
    overlap_expr = f"{start_col} < lag({end_col}) OVER (PARTITION BY {key} ORDER BY {start_col}, {end_col}) AS is_early"
    violations = aggregate(
        df.selectExpr(key, overlap_expr).filter("is_early"),
        [key],
        "count(*) AS row_count",
    )
    if not violations.isEmpty():
        _raise_violation(table, {f"disjoint({key})": violations})


def _bitmap_position_exprs(column: str) -> tuple[str, str]:
    """Return SQL for an integer's word index and bit mask in a bitmap of 64-bit words."""
    key_expr = f"CAST({column} AS BIGINT)"
    return f"shiftright({key_expr}, 6)", f"shiftleft(1L, CAST({key_expr} & 63 AS INT))"


def _find_integer_key_violations(
    df: DataFrame, primary_key: str | None, parent_keys: dict[str, DataFrame]
) -> DataFrame:
    """Return the ``name`` of each violated primary or foreign key, possibly repeated, in one scan and one shuffle.

    ``parent_keys`` maps each foreign key to its allowed values. Keys are shuffled as bitmaps of 64-bit words,
    which is very cheap for dense keys. The primary key has duplicates if a word has fewer set bits than rows,
    and a foreign key has orphans if a word has a bit that is not set in the parent's word.
    """
    columns = list(parent_keys)
    constraint_names = [f"'foreign_key({column})'" for column in parent_keys]
    if primary_key:
        columns.append(primary_key)
        constraint_names.append(f"'primary_key({primary_key})'")
    stack_args = ", ".join(
        f"{index}, {', '.join(_bitmap_position_exprs(column))}"
        for index, column in enumerate(columns)
    )
    key_bits = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (number, word, bit)",
        "1 AS n",
        "0L AS allowed",
    )
    word_expr, bit_expr = _bitmap_position_exprs("value")
    parent_bits = (
        keys.selectExpr(
            f"{index} AS number",
            f"{word_expr} AS word",
            "0L AS bit",
            "0 AS n",
            f"{bit_expr} AS allowed",
        )
        for index, keys in enumerate(parent_keys.values())
    )
    agg_exprs = "sum(n) AS n", "bit_or(bit) AS bits", "bit_or(allowed) AS allowed"
    bitmaps = aggregate(
        union_all([key_bits, *parent_bits]).filter("word IS NOT NULL"),
        ["number", "word"],
        *agg_exprs,
    )
    violations = bitmaps.filter(
        f"if(number = {len(parent_keys)}, n > bit_count(bits), (bits & ~allowed) != 0)"
    )
    return violations.selectExpr(
        f"array({', '.join(constraint_names)})[number] AS name"
    )


def enforce_keys(
    df: DataFrame, table: Table, read_parent: Callable[[Table], DataFrame]
) -> None:
    """Validate the table's primary, unique and foreign keys in one action, and raise if any is violated."""
    parent_keys = {
        column: read_parent(parent).selectExpr(
            f"CAST({parent.primary_key} AS BIGINT) AS value"
        )
        for column, parent in table.foreign_keys.items()
    }
    violations = {
        f"unique({column})": find_duplicate_keys(df, [column])
        for column in table.unique
    }
    checks = [
        duplicates.selectExpr(f"'{name}' AS name")
        for name, duplicates in violations.items()
    ]
    if table.primary_key or parent_keys:
        checks.append(_find_integer_key_violations(df, table.primary_key, parent_keys))
    if not union_all(checks).isEmpty():
        violated_constraints = union_all(checks).distinct().collect()
        for column, keys in parent_keys.items():
            violations[f"foreign_key({column})"] = find_orphan_keys(
                df, column, keys, "value"
            )
        if table.primary_key:
            violations[f"primary_key({table.primary_key})"] = find_duplicate_keys(
                df, [table.primary_key]
            )
        _raise_violation(
            table.name,
            {row.name: violations[row.name] for row in sorted(violated_constraints)},
        )
