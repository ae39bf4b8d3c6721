"""Rebuild and compact the inventory dimension's history, and add inferred members to it."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.times import END_OF_TIME, OPEN_START_LITERAL, timestamp_at
from starloom.operators.frames import aggregate
from starloom.operators.keys import get_max_key, with_sequential_key
from starloom.operators.skew import lookup_join
from starloom.operators.states import find_unchanged_intervals
from starloom.operators.validity import with_chain_start
from starloom.plans.dimensions import FILM_ATTRIBUTES
from starloom.schema.core import DIM_INVENTORY, VALIDITY_FIELDS
from starloom.schema.spec import Field, Table
from starloom.session import run_concurrently
from starloom.sources.snapshots import SourceHistory
from starloom.storage.warehouse import Draft

DIM_INVENTORY_BY_STATE = Table(
    "core.dim_inventory_by_state",
    [
        Field("inventory_id", "bigint"),
        Field("version_no", "int"),
        Field("film_id", "bigint"),
        Field("store_id", "bigint"),
        *VALIDITY_FIELDS,
    ],
)

DIM_INVENTORY_COMPACT = replace(
    DIM_INVENTORY,
    name="core.dim_inventory_compact",
    fields=[*DIM_INVENTORY.fields, Field("last_version", "int")],
)

COMPACTION_KEY_MAP = Table(
    "core.dim_inventory_key_map",
    [Field("inventory_pk", "bigint"), Field("kept_pk", "bigint")],
)


def build_history_from_snapshots(history: SourceHistory, run_ts: datetime) -> DataFrame:
    """Build SCD2 inventory history from full source snapshots, ignoring ``last_update``.

    Only a change of film or store creates a version, and an item missing from a snapshot is treated as deleted.
    Versions change at the snapshot timestamps; the current snapshot uses ``run_ts``.
    """
    snapshot_times = [*history.times, run_ts, END_OF_TIME]
    non_deleted_rows = history.states().filter("deleted IS NULL")
    return find_unchanged_intervals(
        non_deleted_rows, "inventory_id", ["film_id", "store_id"]
    ).selectExpr(
        "* EXCEPT (first_run, last_run)",
        f"if(version_no = 1, {OPEN_START_LITERAL}, {timestamp_at(snapshot_times, 'first_run')}) AS effective_date_from",
        f"{timestamp_at(snapshot_times, 'last_run + 1')} AS effective_date_to",
        f"last_run = {history.last_run} AS is_active",
    )


def compact_inventory_history(draft: Draft) -> None:
    """Write a compacted inventory dimension, merging each chain of contiguous, identical versions into its first.

    The original dimension is left unchanged because the facts reference it. ``COMPACTION_KEY_MAP`` maps each
    original surrogate key to the retained one.
    """
    chained_versions = with_chain_start(
        draft.read(DIM_INVENTORY), "inventory_id", FILM_ATTRIBUTES
    )
    chain_window = "OVER (PARTITION BY inventory_id, first_version)"
    end_columns = ("effective_date_to", "is_active")
    merged = chained_versions.selectExpr(
        f"* EXCEPT ({', '.join(end_columns)})",
        *(
            f"max_by({column}, version_no) {chain_window} AS {column}"
            for column in end_columns
        ),
        f"max(version_no) {chain_window} AS last_version",
        f"min_by(inventory_pk, version_no) {chain_window} AS kept_pk",
    )
    run_concurrently(
        draft.spark,
        partial(
            draft.replace,
            DIM_INVENTORY_COMPACT,
            merged.filter("version_no = first_version"),
        ),
        partial(
            draft.replace, COMPACTION_KEY_MAP, merged.select(COMPACTION_KEY_MAP.columns)
        ),
    )


def add_inferred_inventory(
    draft: Draft, rental: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Append an inferred member for each rented item missing from the dimension, so that its facts are not dropped.

    An inferred member has an unbounded validity range and only the source's ``film_id``, if any, until a merge
    populates it. Returns the inferred members with ``rentals`` and ``first_rental``.
    """
    dimension = draft.read(DIM_INVENTORY)
    rentals = rental.select("inventory_id", "rental_id", "rental_date")
    unmatched_rentals = lookup_join(
        rentals, dimension.select("inventory_id"), "inventory_id", "left_anti"
    )
    missing_items = aggregate(
        unmatched_rentals,
        ["inventory_id"],
        "count(DISTINCT rental_id) AS rentals",
        "min(rental_date) AS first_rental",
    ).join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
    inferred_members = with_sequential_key(
        missing_items,
        "inventory_pk",
        ["inventory_id"],
        get_max_key(dimension, "inventory_pk"),
    )

    null_exprs = (
        f"NULL AS {attribute}"
        for attribute in FILM_ATTRIBUTES
        if attribute != "film_id"
    )
    draft.append(
        DIM_INVENTORY,
        inferred_members.selectExpr(
            "*", "1 AS version_no", "true AS is_inferred", *null_exprs
        ),
    )
    return inferred_members.select(
        "inventory_pk", "inventory_id", "film_id", "rentals", "first_rental"
    )
