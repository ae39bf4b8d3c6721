"""Point-in-time joins of payments and rentals to their dimension versions.

Exact duplicates are removed and events without a valid version are kept, so totals reconcile with the source.
Inventory is joined as of the rental start, and staff as of the event's own timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.functions.money import total
from starloom.operators.frames import aggregate
from starloom.operators.skew import cluster_by_key, lookup_join, estimate_task_count
from starloom.operators.validity import join_version_as_of
from starloom.plans.calendar import with_date_key
from starloom.plans.facts import prepare_fact_sources
from starloom.schema.core import (
    DIM_DATE,
    DIM_INVENTORY,
    DIM_STAFF,
    FACT_PAYMENT_POINT_IN_TIME,
    FACT_RENTAL_POINT_IN_TIME,
)
from starloom.sources.rentals import deduplicate_rentals
from starloom.sources.tables import Sources
from starloom.storage.warehouse import Draft

_INVENTORY_KEY_COLUMNS = (
    "version_no AS inventory_version",
    "inventory_pk AS inventory_fk",
)
_STAFF_KEY_COLUMNS = ("version_no AS staff_version", "staff_pk AS staff_fk")


def join_payments_to_inventory(
    payment: DataFrame,
    rental: DataFrame,
    dim_inventory: DataFrame,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join distinct payments to their rental's start and ``inventory_id``, plus inventory ``columns`` as of that start."""
    num_tasks = estimate_task_count(payment, rental)
    rental_lookup = rental.select("rental_id", "rental_date", "inventory_id")
    rentals = deduplicate_rentals(
        cluster_by_key(rental_lookup, "rental_id", rental, num_tasks)
    )
    rentals = join_version_as_of(
        rentals,
        "rental_date",
        dim_inventory,
        "inventory_id",
        columns,
        how,
        keys_from=rental,
    )
    payments = cluster_by_key(payment, "rental_id", tasks=num_tasks).distinct()
    return lookup_join(
        payments, rentals, "rental_id", how, keys_from=payment, tasks=num_tasks
    )


def join_payments_to_versions(
    payment: DataFrame,
    rental: DataFrame,
    dim_inventory: DataFrame,
    inventory_columns: Sequence[str],
    dim_staff: DataFrame,
    staff_columns: Sequence[str],
) -> DataFrame:
    """Apply ``join_payments_to_inventory``, then add ``staff_columns`` from the staff version valid at payment time."""
    payments = join_payments_to_inventory(
        payment, rental, dim_inventory, inventory_columns
    )
    return join_version_as_of(
        payments,
        "payment_date",
        dim_staff,
        "staff_id",
        staff_columns,
        keys_from=payment,
    )


def rebuild_payments(draft: Draft, sources: Sources) -> None:
    """Rebuild the point-in-time payment fact, with one row per distinct payment covered by the date dimension."""
    payment, rental = prepare_fact_sources(sources)
    dim_inventory = draft.read(DIM_INVENTORY)
    dim_staff = draft.read(DIM_STAFF)
    payments = join_payments_to_versions(
        payment,
        rental,
        dim_inventory,
        _INVENTORY_KEY_COLUMNS,
        dim_staff,
        _STAFF_KEY_COLUMNS,
    )
    fact_df = with_date_key(
        payments, "payment_date", draft.read(DIM_DATE), "payment_date_fk"
    )
    draft.replace(FACT_PAYMENT_POINT_IN_TIME, fact_df)


def rebuild_rentals(draft: Draft, sources: Sources) -> None:
    """Rebuild the point-in-time rental fact.

    Writes one row per rental whose start date is in the date dimension, with its payment count and total.
    """
    payment, rental = prepare_fact_sources(sources)
    num_tasks = estimate_task_count(payment, rental)
    payments, rentals = (
        cluster_by_key(df, "rental_id", tasks=num_tasks) for df in (payment, rental)
    )
    payment_totals = aggregate(
        payments.distinct(),
        ["rental_id"],
        "count(*) AS payments",
        f"{total('amount')} AS amount",
    )
    fact_df = (
        deduplicate_rentals(rentals)
        .join(payment_totals, "rental_id", "left")
        .fillna({"payments": 0})
    )
    dim_date = draft.read(DIM_DATE)
    fact_df = with_date_key(fact_df, "rental_date", dim_date, "rental_date_fk")
    fact_df = with_date_key(
        fact_df, "return_date", dim_date, "return_date_fk", "left"
    ).drop("customer_id", "return_date")
    for table, join_key, columns in (
        (DIM_INVENTORY, "inventory_id", _INVENTORY_KEY_COLUMNS),
        (DIM_STAFF, "staff_id", _STAFF_KEY_COLUMNS),
    ):
        fact_df = join_version_as_of(
            fact_df,
            "rental_date",
            draft.read(table),
            join_key,
            columns,
            keys_from=rental,
        )
    draft.replace(FACT_RENTAL_POINT_IN_TIME, fact_df)
