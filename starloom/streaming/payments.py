"""Micro-batch steps for the payment stream."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.money import TOTAL_TYPE
from starloom.functions.times import DateRange, to_date_key, to_date_expr
from starloom.operators.skew import HotKeys, lookup_join
from starloom.schema.spec import (
    Field,
    Partition,
    Table,
    partition_by_id_range,
    partition_by_date_key_month,
    partition_by_month,
)
from starloom.schema.staging import PAYMENT
from starloom.session import run_concurrently, get_shuffle_partitions
from starloom.sources.rentals import join_rentals_with_discs
from starloom.sources.tables import Sources
from starloom.storage.incremental import (
    MergeOnReadTable,
    append_new_rows,
    compact,
    read_near,
)
from starloom.storage.scratch import materialize
from starloom.storage.warehouse import Draft, Release
from starloom.streaming.runner import BatchStep

DISTINCT_PAYMENTS = replace(
    PAYMENT,
    name="staging.payment_distinct",
    partitions=[partition_by_month("payment_date")],
    sorted_by=["payment_id"],
)

DAILY_STAFF_REVENUE = MergeOnReadTable(
    Table(
        "stream.daily_staff_revenue",
        [
            Field("payment_day", "date"),
            Field("staff_id", "bigint"),
            Field("payments", "bigint"),
            Field("refunds", "bigint"),
            Field("revenue", TOTAL_TYPE),
            Field("last_payment", "timestamp_ntz"),
        ],
        partitions=[partition_by_month("payment_day")],
    ),
    keys="payment_day, staff_id",
    combine="""
        SELECT payment_day, staff_id, sum(payments) AS payments, sum(refunds) AS refunds, sum(revenue) AS revenue,
            max(last_payment) AS last_payment
        FROM {rows} GROUP BY payment_day, staff_id""",
)

RENTAL_FILM_LOOKUP = Table(
    "stream.rented_films",
    [
        Field("rental_id", "bigint"),
        Field("inventory_id", "bigint"),
        Field("film_id", "bigint", nullable=True),
    ],
    sorted_by=["rental_id"],
)
STAFF_STORE_LOOKUP = Table(
    "stream.staff_stores",
    [Field("staff_id", "bigint"), Field("store_id", "bigint")],
    sorted_by=["staff_id"],
)

MAX_LOOKUP_PARTITIONS = 1024

_PAYMENT_FIELDS = (Field("payment_id", "bigint"), Field("amount", "decimal(5,2)"))
_LOOKUP_FIELDS = (
    Field("payment_date_fk", "int"),
    Field("inventory_id", "bigint"),
    Field("film_id", "bigint"),
    Field("store_id", "bigint"),
)
PAYMENT_FACTS = Table(
    "stream.fact_payment",
    [*_PAYMENT_FIELDS, *_LOOKUP_FIELDS],
    partitions=[partition_by_date_key_month("payment_date_fk")],
)
UNMATCHED_PAYMENTS = Table(
    "quarantine.stream_payment",
    [
        *PAYMENT.fields,
        *(replace(field, nullable=True) for field in _LOOKUP_FIELDS),
        Field("status", "string"),
    ],
    partitions=[Partition("year", "int", "year(payment_date)")],
)


def stage_new_payments(
    draft: Draft, batch: DataFrame, table: Table = DISTINCT_PAYMENTS
) -> None:
    """Append the batch's payments, dropping exact duplicates across the table's full history."""
    append_new_rows(draft, table, batch)


def add_daily_takings(
    draft: Draft, batch: DataFrame, table: MergeOnReadTable = DAILY_STAFF_REVENUE
) -> None:
    """Add the batch's payments, including duplicates, to daily staff revenue. Late payments update past days."""
    revenue_deltas = batch.selectExpr(
        f"{to_date_expr('payment_date')} AS payment_day",
        "staff_id",
        "1L AS payments",
        "if(amount < 0, 1L, 0L) AS refunds",
        "amount AS revenue",
        "payment_date AS last_payment",
    )
    table.add(draft, revenue_deltas)


def write_lookups(draft: Draft, sources: Sources) -> None:
    """Write the rental-to-film and staff-to-store lookups, range-partitioned according to their min and max IDs."""
    num_partitions = min(get_shuffle_partitions(draft.spark), MAX_LOOKUP_PARTITIONS)

    def write_lookup(table: Table, rows: DataFrame, source: DataFrame) -> None:
        (key,) = table.sorted_by
        min_id, max_id = source.selectExpr(
            f"coalesce(min({key}), 0)", f"coalesce(max({key}), 0)"
        ).first()
        partition_spec = partition_by_id_range(
            key,
            max_id // num_partitions - min_id // num_partitions + 1,
            MAX_LOOKUP_PARTITIONS,
        )
        draft.replace(replace(table, partitions=[partition_spec]), rows)

    rentals = sources["rental"].select("rental_id", "inventory_id")
    discs = sources["inventory"].select("inventory_id", "film_id")
    staff = sources["staff"]
    run_concurrently(
        draft.spark,
        lambda: write_lookup(
            RENTAL_FILM_LOOKUP, join_rentals_with_discs(rentals, discs, "left"), rentals
        ),
        lambda: write_lookup(STAFF_STORE_LOOKUP, staff, staff),
    )


def enrich_payments(
    payments: DataFrame, lookups: Release, calendar: DateRange
) -> DataFrame:
    """Add each payment's date key, disc, film and store (null if unmatched), plus the lookup ``status``."""
    read_tasks = (
        partial(read_near, lookups, table, payments)
        for table in (RENTAL_FILM_LOOKUP, STAFF_STORE_LOOKUP)
    )
    rentals, staff = run_concurrently(lookups.spark, *read_tasks)
    HotKeys.expect(payments, "rental_id", "staff_id")
    enriched = lookup_join(payments, rentals, "rental_id", "left")
    enriched = lookup_join(enriched, staff, "staff_id", "left", keys_from=payments)
    status = """CASE
        WHEN inventory_id IS NULL THEN 'no_rental'
        WHEN film_id IS NULL THEN 'no_disc'
        WHEN store_id IS NULL THEN 'no_staff'
        WHEN payment_date_fk IS NULL THEN 'no_date'
        ELSE 'ok'
    END"""
    date_key = (
        f"if({calendar.covers('payment_date')}, {to_date_key('payment_date')}, NULL)"
    )
    return enriched.selectExpr("*", f"{date_key} AS payment_date_fk").selectExpr(
        "*", f"{status} AS status"
    )


def append_payment_facts(
    draft: Draft, batch: DataFrame, sources: Sources, calendar: DateRange
) -> None:
    """Append a fact row for each payment whose lookups all succeed, and quarantine the rest with all their columns.

    ``sources`` is read only if the lookup tables do not exist yet; use ``make_payment_facts_step`` for resumed streams.
    """
    if RENTAL_FILM_LOOKUP.name not in draft.table_names:
        write_lookups(draft, sources)
    enriched = materialize(enrich_payments(batch, draft, calendar))

    def compact_and_append(table: Table, condition: str) -> None:
        compact(draft, table)
        draft.append(table, enriched.filter(condition))

    run_concurrently(
        draft.spark,
        partial(compact_and_append, PAYMENT_FACTS, "status = 'ok'"),
        partial(compact_and_append, UNMATCHED_PAYMENTS, "status != 'ok'"),
    )


def make_payment_facts_step(sources: Sources, calendar: DateRange) -> BatchStep:
    """Return an ``append_payment_facts`` step for a single stream run that refreshes the lookups on its first batch."""
    refreshed = False

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        nonlocal refreshed
        if not refreshed:
            write_lookups(draft, sources)
        append_payment_facts(draft, batch, sources, calendar)
        refreshed = True

    return process_batch
