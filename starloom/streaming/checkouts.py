"""Stream-stream join of rentals and payments, regardless of arrival order."""

from dataclasses import replace

from pyspark.sql import DataFrame

from starloom.functions.money import TOTAL_TYPE
from starloom.functions.times import to_date_key
from starloom.operators.frames import union_all
from starloom.operators.skew import lookup_join
from starloom.schema.spec import Field, Table, partition_by_month
from starloom.schema.staging import PAYMENT
from starloom.session import run_concurrently
from starloom.storage.incremental import MergeOnReadTable, append_new_rows, read_near
from starloom.storage.warehouse import Draft

_GRACE_PERIOD = "INTERVAL 1 HOUR"
_RENTAL_FIELDS = (Field("rental_id", "bigint"), Field("rental_date", "timestamp_ntz"))

SEEN_RENTALS = Table(
    "stream.checkout_rentals",
    [*_RENTAL_FIELDS, Field("rental_day", "int")],
    partitions=[partition_by_month("rental_date")],
    sorted_by=["rental_id", "rental_day"],
)

SEEN_PAYMENTS = replace(
    PAYMENT,
    name="stream.checkout_payments",
    partitions=[partition_by_month("payment_date")],
    sorted_by=["rental_id", "payment_id"],
)

CHECKOUTS = MergeOnReadTable(
    Table(
        "stream.checkouts",
        [
            *_RENTAL_FIELDS,
            Field("payments", "bigint"),
            Field("amount", TOTAL_TYPE),
            Field("unpaid", "boolean"),
        ],
        partitions=[partition_by_month("rental_date")],
    ),
    keys="rental_id",
    combine="""
        SELECT rental_id, min(rental_date) AS rental_date, sum(payments) AS payments, sum(amount) AS amount,
            bool_and(unpaid) AS unpaid
        FROM {rows} GROUP BY rental_id""",
)


def checkout_events(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Union the two streams. Rental events have a ``rental_date``; payment events have the payment columns."""
    return payments.unionByName(
        rentals.select("rental_id", "rental_date"), allowMissingColumns=True
    )


def _with_rental_day(rentals: DataFrame) -> DataFrame:
    """Add an integer ``rental_day`` key, since Spark can skip row groups on integers but not on ``timestamp_ntz``."""
    return rentals.selectExpr("*", f"{to_date_key('rental_date')} AS rental_day")


def _match_payments_to_rentals(payments: DataFrame, rentals: DataFrame) -> DataFrame:
    in_grace_period = (
        f"payment_date BETWEEN rental_date AND rental_date + {_GRACE_PERIOD}"
    )
    matched = lookup_join(
        payments,
        rentals.select("rental_id", "rental_date"),
        "rental_id",
        condition=in_grace_period,
    )
    return matched.selectExpr(
        "rental_id", "rental_date", "1L AS payments", "amount", "false AS unpaid"
    )


def match_checkouts(
    draft: Draft,
    batch: DataFrame,
    checkouts: MergeOnReadTable = CHECKOUTS,
    seen_rentals: Table = SEEN_RENTALS,
    seen_payments: Table = SEEN_PAYMENTS,
) -> None:
    """Store a batch of ``checkout_events`` and add its new rentals and matches to ``checkouts``.

    A payment matches its rental if made within one hour after the rental starts, bounds inclusive. New payments
    are joined to all rentals, and new rentals only to previously stored payments, so each match is emitted once.
    """
    rentals, payments = run_concurrently(
        draft.spark,
        lambda: append_new_rows(
            draft,
            seen_rentals,
            _with_rental_day(batch.filter("rental_date IS NOT NULL")),
        ),
        lambda: append_new_rows(
            draft, seen_payments, batch.filter("rental_date IS NULL")
        ),
    )
    rental_bounds = payments.selectExpr(
        "rental_id",
        f"stack(2, payment_date - {_GRACE_PERIOD}, payment_date) AS rental_date",
    )
    payment_bounds = rentals.selectExpr(
        "rental_id",
        f"stack(2, rental_date, rental_date + {_GRACE_PERIOD}) AS payment_date",
    )
    matches = run_concurrently(
        draft.spark,
        lambda: _match_payments_to_rentals(
            payments, read_near(draft, seen_rentals, _with_rental_day(rental_bounds))
        ),
        lambda: _match_payments_to_rentals(
            read_near(draft.base, seen_payments, payment_bounds), rentals
        ),
    )
    unpaid = rentals.selectExpr(
        "rental_id", "rental_date", "0L AS payments", "0.00 AS amount", "true AS unpaid"
    )
    checkouts.add(draft, union_all([unpaid, *matches]))
