"""The payment and rental fact tables.

Both join to their dimensions on the natural key only, so an inventory item with two versions produces two
fact rows, each with the full amount. To sum amounts across versions, use ``starloom.plans.point_in_time``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import total
from starloom.operators.frames import aggregate, count_duplicates
from starloom.operators.keys import with_row_key
from starloom.operators.skew import (
    HotKeys,
    cluster_by_key,
    is_broadcast_sized,
    lookup_join,
    estimate_task_count,
)
from starloom.plans.calendar import with_date_key
from starloom.schema.core import (
    DIM_DATE,
    DIM_INVENTORY,
    DIM_STAFF,
    FACT_PAYMENT,
    FACT_RENTAL,
    FACTS,
)
from starloom.schema.spec import Table
from starloom.sources.tables import Sources
from starloom.storage.warehouse import Draft, Release


def prepare_fact_sources(sources: Sources) -> tuple[DataFrame, DataFrame]:
    """Return the payment and rental sources, registering their join keys so hot key detection scans each once."""
    payment_df = sources["payment"]
    rental_df = sources["rental"]
    HotKeys.expect(payment_df, "rental_id", "staff_id")
    HotKeys.expect(rental_df, "rental_id", "inventory_id", "staff_id")
    return payment_df, rental_df


def _join_all_versions(
    df: DataFrame,
    dimension_df: DataFrame,
    key_prefix: str,
    keys_from: DataFrame,
    tasks: int | None,
) -> DataFrame:
    """Replace ``<key_prefix>_id`` with ``<key_prefix>_fk``, producing one row per version of that ID."""
    keys_df = dimension_df.selectExpr(
        f"{key_prefix}_id", f"{key_prefix}_pk AS {key_prefix}_fk"
    )
    return lookup_join(
        df, keys_df, f"{key_prefix}_id", keys_from=keys_from, tasks=tasks
    ).drop(f"{key_prefix}_id")


def _build_inventory_skew_proxy(
    payment_df: DataFrame, rental_df: DataFrame
) -> DataFrame:
    """Approximate the ``inventory_id`` skew of the payments, whether from many rentals or one with many payments."""
    if is_broadcast_sized(payment_df) or not (
        hot_keys := HotKeys.find(payment_df, ["rental_id"])
    ):
        return rental_df
    hot_rentals_df = F.broadcast(
        rental_df.filter(hot_keys.condition)
        .select("rental_id", "inventory_id")
        .distinct()
    )
    return (
        payment_df.join(hot_rentals_df, "rental_id")
        .select("inventory_id")
        .union(rental_df.select("inventory_id"))
    )


def payment_facts(
    sources: Sources, calendar: DataFrame, discs: DataFrame, staff: DataFrame
) -> DataFrame:
    """Build one row per payment ID, date, inventory version of the rental and staff version of the payment.

    Payments without a matching rental, dimension version or calendar date are dropped. ``amount``
    includes every duplicate of a payment or of its rental.
    """
    payment_df, rental_df = prepare_fact_sources(sources)
    skew_proxy_df = _build_inventory_skew_proxy(payment_df, rental_df)
    tasks = estimate_task_count(payment_df, rental_df)
    rental_lookup_df = rental_df.select("rental_id", "inventory_id")
    inventory_key = "inventory_id"
    if can_broadcast := is_broadcast_sized(skew_proxy_df):
        # A small rental table joins to its versions without a shuffle, which saves a lookup per payment.
        rental_lookup_df = _join_all_versions(
            rental_lookup_df, discs, "inventory", rental_df, tasks
        )
        inventory_key = "inventory_fk"
    # Collapse duplicate rentals into a count, so they multiply the amount without fanning out the join.
    rental_lookup_df = count_duplicates(
        cluster_by_key(rental_lookup_df, "rental_id", rental_df, tasks)
    )
    dated_payments_df = with_date_key(
        payment_df, "payment_date", calendar, "payment_date_fk"
    ).select("payment_id", "rental_id", "staff_id", "amount", "payment_date_fk")
    joined_df = lookup_join(
        dated_payments_df,
        rental_lookup_df,
        "rental_id",
        keys_from=payment_df,
        tasks=tasks,
    )
    # For a large rental table, the aggregation shares a shuffle with the version lookup, and rows only fan out afterwards.
    totals_df = aggregate(
        cluster_by_key(joined_df, "inventory_id", skew_proxy_df, tasks),
        ["payment_id", "payment_date_fk", inventory_key, "staff_id"],
        "sum(amount * copies) AS amount",
    )
    versioned_df = (
        totals_df
        if can_broadcast
        else _join_all_versions(totals_df, discs, "inventory", skew_proxy_df, tasks)
    )
    return _join_all_versions(versioned_df, staff, "staff", payment_df, tasks)


def rental_facts(
    sources: Sources, calendar: DataFrame, discs: DataFrame, staff: DataFrame
) -> DataFrame:
    """Build one row per rental, inventory version and staff version.

    Rentals with no dimension version or a rental date outside the calendar are dropped; a return date outside
    it gets a null key. Each duplicate of a rental is paired with each of its payment rows. ``cnt`` counts the
    pairs and ``amount`` sums them; for an unpaid rental, ``cnt`` is its own row count and ``amount`` is null.
    """
    payment_df, rental_df = prepare_fact_sources(sources)
    tasks = estimate_task_count(payment_df, rental_df)
    dated_df = with_date_key(rental_df, "rental_date", calendar, "rental_date_fk")
    dated_df = with_date_key(
        dated_df, "return_date", calendar, "return_date_fk", "left"
    )
    rental_keys_df = dated_df.drop("rental_date", "return_date", "customer_id")
    rental_counts_df = count_duplicates(
        cluster_by_key(rental_keys_df, "rental_id", rental_df, tasks)
    )
    clustered_payments_df = cluster_by_key(payment_df, "rental_id", tasks=tasks)
    payment_totals_df = aggregate(
        clustered_payments_df,
        ["rental_id"],
        "count(*) AS payments",
        f"{total('amount')} AS paid",
    )
    measures_df = rental_counts_df.join(
        payment_totals_df, "rental_id", "left"
    ).selectExpr(
        "* EXCEPT (copies, payments, paid)",
        "copies * coalesce(payments, 1) AS cnt",
        "copies * paid AS amount",
    )
    versioned_df = _join_all_versions(measures_df, discs, "inventory", rental_df, tasks)
    return _join_all_versions(versioned_df, staff, "staff", rental_df, tasks)


_FACT_BUILDERS = {FACT_PAYMENT.name: payment_facts, FACT_RENTAL.name: rental_facts}


def rebuild_fact(draft: Draft, fact: Table, sources: Sources) -> None:
    """Rebuild one fact table from the given rentals and payments and the draft's dimensions."""
    dimension_dfs = (
        draft.read(table) for table in (DIM_DATE, DIM_INVENTORY, DIM_STAFF)
    )
    draft.replace(
        fact,
        with_row_key(
            _FACT_BUILDERS[fact.name](sources, *dimension_dfs), fact.primary_key
        ),
    )


def reset_facts(draft: Draft) -> None:
    """Truncate both fact tables, leaving all other tables unchanged."""
    for fact in FACTS:
        draft.truncate(fact)


def with_dimension_columns(
    release: Release,
    fact: Table,
    inventory: Sequence[str] = (),
    staff: Sequence[str] = (),
) -> DataFrame:
    """Read a fact table and add columns, given as ``selectExpr`` expressions, from the dimension versions it references."""
    enriched_df = fact_df = release.read(fact)
    for foreign_key, columns in (("inventory_fk", inventory), ("staff_fk", staff)):
        if columns:
            dimension = fact.foreign_keys[foreign_key]
            versions_df = release.read(dimension).selectExpr(
                f"{dimension.primary_key} AS {foreign_key}", *columns
            )
            joined_df = lookup_join(
                enriched_df,
                versions_df,
                foreign_key,
                "left",
                keys_from=fact_df,
                tasks=estimate_task_count(fact_df),
            )
            enriched_df = joined_df.select(
                *enriched_df.columns, *versions_df.columns[1:]
            )
    return enriched_df
