"""Anonymize long-inactive customers while preserving all rentals, payments and amounts."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.money import total
from starloom.functions.times import OPEN_END_LITERAL, time_literal
from starloom.maintenance.payments import MONTHLY_PAYMENTS
from starloom.operators.frames import aggregate
from starloom.operators.skew import lookup_join
from starloom.schema.spec import Table, partition_by_month
from starloom.schema.staging import RENTAL
from starloom.session import run_concurrently
from starloom.storage.scratch import materialize, scratch_scope
from starloom.storage.warehouse import Draft, Release, Warehouse

ERASED_ID = -1

MONTHLY_RENTALS = replace(
    RENTAL, name="core.rental_by_month", partitions=[partition_by_month("rental_date")]
)
CUSTOMER_TABLES = (MONTHLY_RENTALS, MONTHLY_PAYMENTS)


def find_inactive_customers(
    rental: DataFrame, payment: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each ``customer_id`` with no open rental and no activity on or after ``cutoff``, excluding ``ERASED_ID``."""
    rental_events = rental.selectExpr(
        "customer_id",
        f"greatest(rental_date, coalesce(return_date, {OPEN_END_LITERAL})) AS time",
    )
    events = rental_events.union(payment.select("customer_id", "payment_date")).filter(
        f"customer_id != {ERASED_ID}"
    )
    last_activity = aggregate(events, ["customer_id"], "max(time) AS time")
    return last_activity.filter(f"time < {time_literal(cutoff)}").select("customer_id")


def _erase_customers_from_table(
    draft: Draft, table: Table, customers: DataFrame
) -> None:
    customer_months = (
        draft.read(table)
        .select("customer_id", "month_start")
        .distinct()
        .join(customers, "customer_id")
    )
    if months := [
        row.month_start
        for row in customer_months.select("month_start").distinct().collect()
    ]:
        flagged = lookup_join(
            draft.read(table, months),
            customers.selectExpr("*", "true AS due"),
            "customer_id",
            "left",
        )
        anonymized = flagged.selectExpr(
            "* EXCEPT (customer_id, due)",
            f"if(due, {ERASED_ID}, customer_id) AS customer_id",
        )
        draft.replace_partitions(table, anonymized, months)


def erase_inactive_customers(warehouse: Warehouse, cutoff: datetime) -> list[str]:
    """Replace the ids from ``find_inactive_customers`` with ``ERASED_ID`` in both tables, in a single release.

    Only the affected monthly partitions are rewritten, and the list of erased ids is not retained. Earlier table
    versions are then purged. Returns the directories that ``Warehouse.purge`` could not delete; the erasure is
    complete only once their owner has expired them.
    """
    with scratch_scope(warehouse.spark), warehouse.draft() as draft:
        customers = materialize(
            find_inactive_customers(*map(draft.read, CUSTOMER_TABLES), cutoff)
        )
        run_concurrently(
            draft.spark,
            *(
                partial(_erase_customers_from_table, draft, table, customers)
                for table in CUSTOMER_TABLES
            ),
        )
    return warehouse.purge(CUSTOMER_TABLES)


def compute_customer_totals(release: Release) -> DataFrame:
    """Return the row count, latest event time and total amount paid per table and ``customer_id``."""
    rentals, payments = map(release.read, CUSTOMER_TABLES)
    events = payments.selectExpr(
        "'payment' AS table_name", "customer_id", "payment_date AS time", "amount"
    ).union(rentals.selectExpr("'rental'", "customer_id", "rental_date", "NULL"))
    measures = (
        "count(*) AS row_count",
        "max(time) AS last_event",
        f"{total('amount')} AS amount",
    )
    return aggregate(events, ["table_name", "customer_id"], *measures)
