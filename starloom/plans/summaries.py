"""Load summary metrics computed from the published tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import total
from starloom.functions.times import OPEN_START_LITERAL
from starloom.operators.frames import aggregate, union_all
from starloom.operators.scd2 import VALIDITY_COLUMNS
from starloom.plans.dimensions import DIMENSIONS, Dimension
from starloom.schema.core import FACT_PAYMENT, FACT_RENTAL, FACTS
from starloom.schema.spec import Table
from starloom.schema.staging import CHANGE_EXTRACTS, SOURCE_TABLES, WATERMARK_LOG
from starloom.storage.warehouse import Release


def compute_table_totals(release: Release, tables: Sequence[Table]) -> DataFrame:
    """Return each table's ``row_count`` and, where applicable, ``active_rows`` and ``amount_total``."""

    def build_exprs(
        table: Table, count_expr: str, active_expr: str, amount_expr: str
    ) -> list[str]:
        return [
            f"'{table.name}' AS table_name",
            f"{count_expr} AS rows",
            f"CAST({active_expr if 'is_active' in table.columns else 'NULL'} AS INT) AS active",
            f"CAST({amount_expr if 'amount' in table.columns else 'NULL'} AS decimal(8,2)) AS amount",
        ]

    # Add a row of zeros per table so that empty tables still appear in the single aggregation's result.
    zero_rows_sql = ", ".join(
        f"struct({', '.join(build_exprs(table, '0', '0', '0'))})" for table in tables
    )
    table_dfs = (
        release.read(table).selectExpr(*build_exprs(table, "1", "is_active", "amount"))
        for table in tables
    )
    return aggregate(
        union_all(
            [release.spark.sql(f"SELECT inline(array({zero_rows_sql}))"), *table_dfs]
        ),
        ["table_name"],
        "sum(rows) AS row_count",
        "sum(active) AS active_rows",
        f"{total('amount')} AS amount_total",
    )


def summarize_release(release: Release) -> DataFrame:
    """Return one row with the latest ``watermark`` and the row count of each SCD2 dimension and fact table."""
    tables = [*(dimension.table for dimension in DIMENSIONS), *FACTS]
    table_dfs = (
        release.read(t).selectExpr(f"'{t.name}' AS counted", "NULL AS update_dt")
        for t in tables
    )
    log_df = release.read(WATERMARK_LOG).selectExpr("NULL AS counted", "update_dt")
    count_exprs = (
        f"count_if(counted = '{table.name}') AS {table.bare_name}_rows"
        for table in tables
    )
    return union_all([log_df, *table_dfs]).selectExpr(
        "max(update_dt) AS watermark", *count_exprs
    )


def diff_watermarks(before: Release, after: Release) -> DataFrame:
    """Return each logged table's ``watermark_before``, ``watermark_after`` and count of ``entries`` in ``after``."""
    logs_df = union_all(
        release.read(WATERMARK_LOG).selectExpr("*", f"{is_later} AS is_later")
        for release, is_later in ((before, False), (after, True))
    )
    return aggregate(
        logs_df,
        ["table_name"],
        f"coalesce(max(update_dt) FILTER (WHERE NOT is_later), {OPEN_START_LITERAL}) AS watermark_before",
        "max(update_dt) FILTER (WHERE is_later) AS watermark_after",
        "count_if(is_later) AS entries",
    )


def _count_rows_and_keys(release: Release, tables: Sequence[Table]) -> DataFrame:
    """Count rows and distinct keys per table. The key is the first column and must have the same type in all."""
    table_names_sql = ", ".join(f"'{table.name}'" for table in tables)
    placeholders_df = release.spark.sql(
        f"SELECT explode(array({table_names_sql})) AS table_name, NULL AS key"
    )
    key_dfs = (
        release.read(t).selectExpr(
            f"'{t.name}' AS table_name", f"{t.columns[0]} AS key"
        )
        for t in tables
    )
    return aggregate(
        union_all([placeholders_df, *key_dfs]),
        ["table_name"],
        "count(key) AS row_count",
        "count(DISTINCT key) AS key_count",
    )


def summarize_staging(before: Release, after: Release) -> DataFrame:
    """Return row and key counts per staging table, plus the used and next watermarks for incremental extracts."""
    counts_df = _count_rows_and_keys(after, SOURCE_TABLES).union(
        _count_rows_and_keys(after, [WATERMARK_LOG])
    )
    watermarks_df = diff_watermarks(before, after).filter(
        F.col("table_name").isin([t.name for t in CHANGE_EXTRACTS])
    )
    watermarks_df = watermarks_df.selectExpr(
        "table_name",
        "watermark_before AS watermark_used",
        "watermark_after AS watermark_next",
    )
    return counts_df.join(watermarks_df, "table_name", "left")


def diff_versions(before: Release, after: Release, dimension: Dimension) -> DataFrame:
    """Return the dimension versions in ``after``, each labeled with its change type since ``before``.

    ``change`` is ``inserted`` for a key's first version, ``opened`` for a later one, ``closed`` for
    a version that became inactive, ``completed`` for a placeholder that was populated, and null otherwise.
    """
    surrogate_key = dimension.history.surrogate_key
    placeholder_expr = dimension.history.placeholder
    before_df = before.read(dimension.table).selectExpr(
        surrogate_key, "is_active AS was_active", f"{placeholder_expr} AS stood_in"
    )
    change_expr = f"""CASE
        WHEN was_active IS NULL THEN if(version_no = 1, 'inserted', 'opened')
        WHEN stood_in AND NOT {placeholder_expr} THEN 'completed'
        WHEN was_active AND NOT is_active THEN 'closed'
    END"""
    joined_df = after.read(dimension.table).join(before_df, surrogate_key, "left")
    return joined_df.selectExpr(*dimension.table.columns, f"{change_expr} AS change")


def summarize_core(before: Release, after: Release) -> DataFrame:
    """Return total, added, closed and active row counts and the total amount per SCD2 dimension and fact table."""
    versions_df = union_all(
        diff_versions(before, after, d).selectExpr(
            f"'{d.table.name}' AS table_name", "change", "is_active"
        )
        for d in DIMENSIONS
    )
    count_exprs = (
        "count_if(change IN ('inserted', 'opened')) AS added",
        "count_if(change = 'closed') AS closed",
    )
    change_counts_df = aggregate(versions_df, ["table_name"], *count_exprs)
    totals_df = compute_table_totals(
        after, [*(dimension.table for dimension in DIMENSIONS), *FACTS]
    )
    is_fact = "active_rows IS NULL"
    return totals_df.join(change_counts_df, "table_name", "left").selectExpr(
        "table_name",
        "row_count",
        f"if({is_fact}, row_count, coalesce(added, 0)) AS added_rows",
        f"if({is_fact}, NULL, coalesce(closed, 0)) AS closed_rows",
        "active_rows",
        "amount_total",
    )


def get_version_columns(dimension: Dimension) -> list[str]:
    """Return select expressions for a version's keys and validity, with the same column names for both dimensions."""
    surrogate_key_expr = f"{dimension.history.surrogate_key} AS surrogate_key"
    return [*dimension.identity, "version_no", surrogate_key_expr, *VALIDITY_COLUMNS]


def count_version_references(release: Release) -> DataFrame:
    """Return every version of both dimensions with counts of the payment and rental fact rows referencing it."""
    versions_df = union_all(
        release.read(d.table).selectExpr(*get_version_columns(d)) for d in DIMENSIONS
    )
    unpivot_fks_expr = "stack(2, 'inventory', inventory_fk, 'staff', staff_fk) AS (dimension, surrogate_key)"
    reference_counts_df = aggregate(
        union_all(
            release.read(fact).selectExpr(
                unpivot_fks_expr, f"{fact is FACT_PAYMENT} AS is_payment"
            )
            for fact in (FACT_PAYMENT, FACT_RENTAL)
        ),
        ["dimension", "surrogate_key"],
        "count_if(is_payment) AS payment_rows",
        "count_if(NOT is_payment) AS rental_rows",
    )
    return versions_df.join(
        reference_counts_df, ["dimension", "surrogate_key"], "left"
    ).selectExpr(
        *versions_df.columns,
        "coalesce(payment_rows, 0) AS payment_rows",
        "coalesce(rental_rows, 0) AS rental_rows",
    )
