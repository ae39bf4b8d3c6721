"""Data quality jobs for the source tables in ``source_dir`` and the dimensions and facts built from them."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.constraints import find_duplicate_keys
from starloom.operators.frames import union_all
from starloom.operators.profile import profile_columns, find_key_conflicts
from starloom.operators.skew import frequent_values
from starloom.operators.validity import find_range_anomalies
from starloom.plans.dimensions import (
    DIMENSIONS,
    INVENTORY_DIMENSION,
    STAFF_DIMENSION,
    build_dimension_versions,
)
from starloom.plans.facts import payment_facts, rental_facts
from starloom.plans.load import backfill_dimensions
from starloom.quality import dimension_audits, fact_audits
from starloom.quality.source_checks import find_foreign_key_violations
from starloom.schema.core import DIM_DATE, DIM_INVENTORY, DIM_STAFF
from starloom.settings import CALENDAR
from starloom.sources.snapshots import SourceHistory
from starloom.sources.tables import Sources
from starloom.storage.warehouse import Warehouse

PROFILED_TABLES = ("payment", "rental", "inventory", "staff")


def _union_with_table_name(dfs_by_table: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*")
        for name, df in dfs_by_table.items()
    )


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the payment, rental, inventory and staff tables to detect a broken extract.

    Returns one row per column with exact row, null and distinct counts, and the count of its most frequent value.
    """
    sources = Sources.in_folder(spark, source_dir)
    return _union_with_table_name(
        {name: profile_columns(sources[name]) for name in PROFILED_TABLES}
    )


def approx_hot_keys(
    spark: SparkSession, source_dir: str, share: float = 0.01
) -> DataFrame:
    """Detect skew in a single pass by finding the keys referenced by at least ``share`` of all payments.

    Returns one row per column and key value. The threshold is 75% of ``share`` so that approximation error
    cannot hide a hot key.
    """
    key_columns = {key: key for key in ("staff_id", "customer_id", "rental_id")}
    hot_keys = frequent_values(
        Sources.in_folder(spark, source_dir)["payment"], key_columns, 0.75 * share
    )
    return hot_keys.withColumnsRenamed({"name": "column_name", "value": "key_value"})


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate keys, which inflate row counts or amounts in the fact tables.

    Returns one row per duplicate rental id, duplicate payment id, or staff id with multiple versions.
    """
    sources = Sources.in_folder(spark, source_dir)
    staff_duplicates = find_duplicate_keys(
        STAFF_DIMENSION.versions(sources), ["staff_id AS key_value"]
    )
    duplicates_by_table = {
        "rental": find_key_conflicts(sources["rental"], "rental_id"),
        "payment": find_key_conflicts(sources["payment"], "payment_id"),
        "dim_staff": staff_duplicates.selectExpr("*", "row_count AS distinct_rows"),
    }
    return _union_with_table_name(duplicates_by_table)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orphan keys and dates outside the calendar, since the load silently drops those source rows.

    Returns one row per table, column and missing value, with the number of affected rows.
    """
    return find_foreign_key_violations(Sources.in_folder(spark, source_dir), CALENDAR)


def inventory_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diff consecutive inventory snapshots to find changes regardless of their update timestamps.

    Returns one row per snapshot and added, changed or removed disc; ``missed`` flags changes the load did not
    capture.
    """
    changes = dimension_audits.diff_source_snapshots(
        SourceHistory(Sources.in_folder(spark, source_dir), "inventory")
    )
    return changes.select(
        "state_no", "inventory_id", "change_type", "changed_columns", "missed"
    )


def lookback_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the lateness of changes missed by the watermark, to help size the lookback window.

    Returns one row per source and lookback in days, with the share of all missed changes that lookback would
    capture. Hard deletes are never captured, so their lookback and share are null.
    """
    sources = Sources.in_folder(spark, source_dir)
    lookbacks = _union_with_table_name(
        {
            dim.name: dimension_audits.compute_required_lookback(
                SourceHistory(sources, dim.name)
            )
            for dim in DIMENSIONS
        }
    )
    cumulative_expr = (
        "sum(changes) OVER (PARTITION BY table_name ORDER BY lookback_days NULLS LAST)"
    )
    share_expr = f"nvl2(lookback_days, {cumulative_expr} / sum(changes) OVER (PARTITION BY table_name), NULL)"
    return lookbacks.selectExpr("*", f"{share_expr} AS share_caught")


def scd2_delta_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry-run the current SCD2 merges to explain why each change will or will not be applied.

    Returns one row per changed disc or staff member with its action; see ``starloom.operators.scd2`` for the actions.
    """
    sources = Sources.in_folder(spark, source_dir)
    return union_all(
        dimension_audits.classify_last_run_changes(dimension, sources).selectExpr(
            *dimension.identity,
            "versions_before",
            "was_active",
            "lookup_found",
            "action",
        )
        for dimension in DIMENSIONS
    )


def scd2_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report versions whose validity ranges leave an as-of lookup unmatched or ambiguous.

    Returns one row per version and finding (``inverted``, ``empty``, ``gap`` or ``overlap``). These are caused by
    out-of-order timestamps.
    """
    return union_all(
        find_range_anomalies(versions, dimension.history.natural_key).selectExpr(
            *dimension.identity, "version_no", "finding"
        )
        for dimension, versions in zip(
            DIMENSIONS, build_dimension_versions(Sources.in_folder(spark, source_dir))
        )
    )


def dim_inventory_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report drift between the inventory dimension and its source caused by changes no load captured.

    Returns one row per mismatched disc, with the ``drift`` type and both film ids.
    """
    sources = Sources.in_folder(spark, source_dir)
    return dimension_audits.detect_inventory_drift(
        INVENTORY_DIMENSION.versions(sources), sources["inventory"], sources["film"]
    )


def dim_staff_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report drift between the staff dimension and its sources caused by changes no load captured.

    Returns one row per mismatched staff member, with the ``drift`` type and any stale attributes.
    """
    sources = Sources.in_folder(spark, source_dir)
    return dimension_audits.detect_staff_drift(
        STAFF_DIMENSION.versions(sources), sources
    )


def fact_rejects(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Summarize the source rows rejected by the fact load and quarantine them at ``location``.

    Returns one row per payment or rental id and reject reason, with its row count and amount.
    """
    warehouse = Warehouse(spark, location)
    sources = Sources.in_folder(spark, source_dir)
    with warehouse.draft() as draft:
        fact_audits.quarantine_rejects(
            draft, sources, *build_dimension_versions(sources), CALENDAR
        )
    return fact_audits.summarize_rejects(warehouse.release())


def fact_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much join fan-out across dimension versions overstates the payment fact's totals.

    Returns one row per month comparing the fact's row count and amount with those of its source payments.
    """
    sources = Sources.in_folder(spark, source_dir)
    return fact_audits.measure_payment_fanout(
        sources, *build_dimension_versions(sources), CALENDAR
    )


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the payment and rental fact amounts by inventory version.

    Returns one row per version whose amounts differ; the differences sum to the total discrepancy.
    """
    sources = Sources.in_folder(spark, source_dir)
    with Warehouse(spark).draft() as draft:
        backfill_dimensions(draft, sources)
    dim_date, dim_inventory, dim_staff = (
        draft.read(table) for table in (DIM_DATE, DIM_INVENTORY, DIM_STAFF)
    )
    facts = (
        build_fact(sources, dim_date, dim_inventory, dim_staff)
        for build_fact in (payment_facts, rental_facts)
    )
    return fact_audits.reconcile_fact_amounts(*facts, dim_inventory)
