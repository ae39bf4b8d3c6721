"""Exact column statistics. Values are pre-aggregated into counts, so frequent values do not cause skew."""

from pyspark.sql import DataFrame

from starloom.operators.frames import aggregate, count_duplicates
from starloom.operators.skew import cluster_by_key, estimate_task_count


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_count``, ``distinct_count`` and ``top_count`` for each ``column_name``.

    ``top_count`` is the frequency of the most common non-null value. All columns share one scan and one
    large shuffle. Values are unpivoted into one column per data type, which preserves their types.
    """
    value_columns = {
        dtype: f"value_{index}"
        for index, dtype in enumerate(dict.fromkeys(t for _, t in df.dtypes))
    }

    def build_struct_expr(column: str, dtype: str, value_expr: str) -> str:
        field_exprs = (
            f"CAST({value_expr if t == dtype else 'NULL'} AS {t}) AS {value_col}"
            for t, value_col in value_columns.items()
        )
        return f"struct('{column}' AS column_name, {', '.join(field_exprs)})"

    unpivoted = df.selectExpr(
        f"inline(array({', '.join(build_struct_expr(c, dtype, c) for c, dtype in df.dtypes)}))"
    )
    # A null placeholder with a count of zero keeps each column in the result even if the table is empty.
    placeholders = df.sparkSession.sql(
        f"SELECT inline(array({', '.join(build_struct_expr(c, dtype, 'NULL') for c, dtype in df.dtypes)})), 0L AS copies"
    )
    is_null = " AND ".join(
        f"{value_col} IS NULL" for value_col in value_columns.values()
    )
    return aggregate(
        count_duplicates(unpivoted).unionByName(placeholders),
        ["column_name"],
        "sum(copies) AS row_count",
        f"sum(if({is_null}, copies, 0)) AS null_count",
        f"count_if(NOT ({is_null})) AS distinct_count",
        f"max(if({is_null}, 0, copies)) AS top_count",
    )


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate ``key_value`` with its ``row_count`` and ``distinct_rows`` (1 if all rows are identical)."""
    count_exprs = ("sum(copies) AS row_count", "count(*) AS distinct_rows")
    distinct_rows = count_duplicates(
        cluster_by_key(df, key, tasks=estimate_task_count(df))
    )
    return aggregate(distinct_rows, [f"{key} AS key_value"], *count_exprs).filter(
        "row_count > 1"
    )
