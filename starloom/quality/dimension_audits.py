"""Detect and classify drift between the dimensions and their sources."""

from pyspark.sql import DataFrame

from starloom.functions.times import timestamp_at, seconds_between
from starloom.operators.frames import aggregate
from starloom.operators.scd2 import classify_changes, build_versions
from starloom.operators.skew import lookup_join
from starloom.operators.states import diff_snapshots
from starloom.operators.watermarks import changed_after_expr
from starloom.plans.dimensions import STAFF_DIMENSION, Dimension
from starloom.sources.snapshots import SourceHistory
from starloom.sources.tables import Sources


def classify_last_run_changes(dimension: Dimension, sources: Sources) -> DataFrame:
    """Return the changes the last run extracts from the current source table, each with its merge action."""
    history = SourceHistory(sources, dimension.name)
    changes_df = history.changes()
    is_last_run = f"run_no = {history.last_run}"
    prior_versions_df = build_versions(
        dimension.resolve(changes_df.filter(f"NOT {is_last_run}"), sources),
        dimension.history,
    )
    natural_key = dimension.history.natural_key
    return classify_changes(
        prior_versions_df,
        changes_df.filter(is_last_run),
        natural_key,
        lambda df: dimension.resolve(df, sources),
    )


def diff_source_snapshots(history: SourceHistory) -> DataFrame:
    """Run ``diff_snapshots`` on a source, adding each run's ``watermark`` and whether it ``missed`` the change."""
    key, *compare_cols = history.current.columns
    watermark_expr = timestamp_at(history.watermarks, "state_no")
    return diff_snapshots(
        history.states(), key, compare_cols, history.last_run
    ).selectExpr(
        "*",
        f"{watermark_expr} AS watermark",
        f"change_type = 'removed' OR NOT {changed_after_expr(watermark_expr)} AS missed",
    )


def compute_required_lookback(history: SourceHistory) -> DataFrame:
    """Count missed ``changes`` by the ``lookback_days`` needed to capture them (null for hard deletes)."""
    days_expr = f"int({seconds_between('greatest(last_update, deleted)', 'watermark')} DIV 86400) + 1"
    lookback_expr = f"if(change_type = 'removed', NULL, {days_expr}) AS lookback_days"
    return aggregate(
        diff_source_snapshots(history).filter("missed"),
        [lookback_expr],
        "count(*) AS changes",
    )


def detect_inventory_drift(
    versions_df: DataFrame, inventory_df: DataFrame, film_df: DataFrame
) -> DataFrame:
    """Return the inventory items that differ between the active versions and the current source.

    ``drift`` is ``hard_deleted``, ``missed_delete`` or ``stale_film`` for an outdated active version,
    and ``unknown_film`` or ``not_loaded`` for a non-deleted source item with no active version.
    """
    active_df = versions_df.filter("is_active").selectExpr(
        "inventory_id", "film_id AS dimension_film_id", "is_active"
    )
    film_lookup_df = film_df.selectExpr("film_id", "true AS film_known")
    source_df = lookup_join(
        inventory_df.select("inventory_id", "film_id", "deleted"),
        film_lookup_df,
        "film_id",
        "left",
    )
    drift_expr = """CASE
        WHEN film_id IS NULL THEN 'hard_deleted'
        WHEN is_active AND deleted IS NOT NULL THEN 'missed_delete'
        WHEN is_active AND NOT film_id <=> dimension_film_id THEN 'stale_film'
        WHEN is_active IS NULL AND deleted IS NULL THEN if(film_known, 'not_loaded', 'unknown_film')
    END"""
    return (
        active_df.join(source_df, "inventory_id", "full")
        .selectExpr(
            "inventory_id",
            f"{drift_expr} AS drift",
            "dimension_film_id",
            "film_id AS source_film_id",
        )
        .filter("drift IS NOT NULL")
    )


def detect_staff_drift(versions_df: DataFrame, sources: Sources) -> DataFrame:
    """Return the staff records that differ between the active versions and the current sources.

    Like ``detect_inventory_drift``, with ``unknown_location`` for a failed lookup. ``stale`` rows list their
    ``stale_columns``. A store address change also causes ``stale``, since it does not create a version by itself.
    """
    attributes = STAFF_DIMENSION.history.attributes
    active_df = versions_df.filter("is_active").selectExpr(
        "staff_id", f"struct({', '.join(attributes)}) AS loaded"
    )
    column_diffs_sql = ", ".join(
        f"if({column} <=> loaded.{column}, NULL, '{column}')" for column in attributes
    )
    drift_expr = """CASE
        WHEN store_id IS NULL THEN 'hard_deleted'
        WHEN loaded IS NOT NULL AND deleted IS NOT NULL THEN 'missed_delete'
        WHEN loaded IS NOT NULL AND differing != '' THEN 'stale'
        WHEN loaded IS NULL AND deleted IS NULL THEN if(lookup_found, 'not_loaded', 'unknown_location')
    END"""
    return (
        active_df.join(
            STAFF_DIMENSION.resolve(sources["staff"], sources), "staff_id", "full"
        )
        .selectExpr("*", f"concat_ws(',', {column_diffs_sql}) AS differing")
        .selectExpr("staff_id", f"{drift_expr} AS drift", "differing")
        .filter("drift IS NOT NULL")
        .selectExpr(
            "staff_id", "drift", "if(drift = 'stale', differing, NULL) AS stale_columns"
        )
    )
