"""Propagate film and address changes to the dimensions; a regular load only does so when inventory or staff change."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.times import time_literal
from starloom.operators.constraints import conform_to_schema
from starloom.operators.scd2 import merge_changes
from starloom.operators.skew import lookup_join
from starloom.plans.dimensions import (
    INVENTORY_DIMENSION,
    STAFF_DIMENSION,
    LOCATION_ATTRIBUTES,
    Dimension,
    build_store_locations,
)
from starloom.session import run_concurrently
from starloom.sources.tables import Sources
from starloom.storage.scratch import materialize_with_metric
from starloom.storage.warehouse import Draft, Release


def offer_attributes(
    draft: Draft,
    dimension: Dimension,
    updates: DataFrame,
    key: str,
    changed_at: datetime,
) -> None:
    """Create a new SCD2 version for each active version that differs from ``updates``, which has one row per ``key``.

    The new version starts at the later of ``changed_at`` and the current version's start, and carries over attributes
    that are not in ``updates``. Inferred members are skipped. Nothing is written if there are no changes.
    """
    history = dimension.history
    versions = draft.read(dimension.table)
    # Conform updates to the stored schema before comparing, or padded strings would count as changed on every run.
    update_schema = replace(
        dimension.table,
        fields=[f for f in dimension.table.fields if f.name in updates.columns],
    )
    attributes_sql = ", ".join(name for name in update_schema.columns if name != key)
    conformed_updates = conform_to_schema(updates, update_schema).selectExpr(
        key, f"struct({attributes_sql}) AS offer"
    )

    matched = lookup_join(
        versions.filter(f"is_active AND NOT {history.placeholder}"),
        conformed_updates,
        key,
    )
    changed_rows = matched.filter(f"NOT offer <=> struct({attributes_sql})").selectExpr(
        history.natural_key,
        *(
            f"offer.{name}" if name in update_schema.columns and name != key else name
            for name in history.attributes
        ),
        f"greatest(effective_date_from, {time_literal(changed_at)}) AS last_update",
        "CAST(NULL AS TIMESTAMP_NTZ) AS deleted",
        "1 AS run_no",
    )
    changes, change_count = materialize_with_metric(changed_rows, "count(*)")
    if change_count:
        draft.replace(dimension.table, merge_changes(versions, changes, history))


def refresh_lookups(
    draft: Draft,
    films: DataFrame,
    addresses: DataFrame,
    sources: Sources,
    changed_at: datetime,
) -> None:
    """Apply film changes to the inventory dimension, and address changes to the staff whose store is at that address.

    ``films`` and ``addresses`` must have one row per id. Addresses with an unknown city are skipped.
    """
    stores = build_store_locations(sources.replacing(address=addresses)).filter(
        "located"
    )
    staff = lookup_join(
        sources["staff"].select("staff_id", "store_id"), stores, "store_id"
    )
    locations = staff.select("staff_id", *LOCATION_ATTRIBUTES)
    run_concurrently(
        draft.spark,
        partial(
            offer_attributes, draft, INVENTORY_DIMENSION, films, "film_id", changed_at
        ),
        partial(
            offer_attributes, draft, STAFF_DIMENSION, locations, "staff_id", changed_at
        ),
    )


def diff_active_attributes(
    before: Release, after: Release, dimension: Dimension
) -> DataFrame:
    """Return one row per changed attribute for each natural key that is active in both releases."""
    key = dimension.history.natural_key
    attributes = dimension.history.attributes
    old_versions = (
        before.read(dimension.table)
        .filter("is_active")
        .selectExpr(key, f"struct({', '.join(attributes)}) AS old")
    )
    stack_args = ", ".join(
        f"'{name}', CAST(old.{name} AS STRING), CAST({name} AS STRING)"
        for name in attributes
    )
    return (
        after.read(dimension.table)
        .filter("is_active")
        .join(old_versions, key)
        .filter(f"NOT old <=> struct({', '.join(attributes)})")
        .selectExpr(
            *dimension.identity,
            "version_no",
            f"stack({len(attributes)}, {stack_args}) AS (column_name, old_value, new_value)",
            "effective_date_from AS changed_at",
        )
        .filter("NOT old_value <=> new_value")
    )
