"""Fact table audits: rejected rows, join fan-out and reconciliation of the payment and rental facts."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.money import TOTAL_TYPE, amount_or_zero, total
from starloom.functions.times import DateRange, to_date_expr, month_start
from starloom.operators.frames import aggregate
from starloom.operators.skew import cluster_by_key, lookup_join
from starloom.schema.spec import Field
from starloom.schema.staging import PAYMENT, RENTAL
from starloom.session import run_concurrently
from starloom.sources.rentals import deduplicate_rentals
from starloom.sources.tables import Sources
from starloom.storage.warehouse import Draft, Release

_REASON_FIELD = Field("reason", "string")
REJECTED_PAYMENTS = replace(
    PAYMENT, name="quarantine.payment", fields=[*PAYMENT.fields, _REASON_FIELD]
)
REJECTED_RENTALS = replace(
    RENTAL, name="quarantine.rental", fields=[*RENTAL.fields, _REASON_FIELD]
)


def _count_versions(versions_df: DataFrame, dimension_name: str) -> DataFrame:
    return aggregate(
        versions_df, [f"{dimension_name}_id"], f"count(*) AS {dimension_name}_versions"
    )


def quarantine_rejects(
    draft: Draft,
    sources: Sources,
    dim_inventory_df: DataFrame,
    dim_staff_df: DataFrame,
    calendar: DateRange,
) -> None:
    """Quarantine the payments and rentals dropped by the fact builds, each with the first applicable ``reason``.

    The reasons are ``no_rental``, ``no_disc``, ``no_staff`` and ``no_date``.
    """
    payment_df = sources["payment"]
    rental_df = sources["rental"]

    def add_inventory_version_counts(df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            _count_versions(dim_inventory_df, "inventory"),
            "inventory_id",
            "left",
            keys_from=rental_df,
        )

    def find_rejects(df: DataFrame, source_df: DataFrame, time_col: str) -> DataFrame:
        reason_expr = f"""CASE
            WHEN inventory_id IS NULL THEN 'no_rental'
            WHEN inventory_versions IS NULL THEN 'no_disc'
            WHEN staff_versions IS NULL THEN 'no_staff'
            WHEN NOT {calendar.covers(time_col)} THEN 'no_date'
        END"""
        df = lookup_join(
            df,
            _count_versions(dim_staff_df, "staff"),
            "staff_id",
            "left",
            keys_from=source_df,
        )
        return df.selectExpr(*source_df.columns, f"{reason_expr} AS reason").filter(
            "reason IS NOT NULL"
        )

    rental_lookup_df = add_inventory_version_counts(
        deduplicate_rentals(rental_df.select("rental_id", "inventory_id"))
    )
    enriched_payment_df = lookup_join(payment_df, rental_lookup_df, "rental_id", "left")
    run_concurrently(
        draft.spark,
        partial(
            draft.replace,
            REJECTED_PAYMENTS,
            find_rejects(enriched_payment_df, payment_df, "payment_date"),
        ),
        partial(
            draft.replace,
            REJECTED_RENTALS,
            find_rejects(
                add_inventory_version_counts(rental_df), rental_df, "rental_date"
            ),
        ),
    )


def summarize_rejects(release: Release) -> DataFrame:
    """Count quarantined rows and sum their payment amounts by ``source_table``, ``source_id`` and ``reason``."""
    rejected_payments_df = release.read(REJECTED_PAYMENTS).selectExpr(
        "'payment' AS source_table", "payment_id AS source_id", "reason", "amount"
    )
    rejected_rentals_df = release.read(REJECTED_RENTALS).selectExpr(
        "'rental'", "rental_id", "reason", "NULL"
    )
    return aggregate(
        rejected_payments_df.union(rejected_rentals_df),
        ["source_table", "source_id", "reason"],
        "count(*) AS row_count",
        f"{total('amount')} AS amount",
    )


def measure_payment_fanout(
    sources: Sources,
    dim_inventory_df: DataFrame,
    dim_staff_df: DataFrame,
    calendar: DateRange,
) -> DataFrame:
    """Compare the payment fact's monthly row counts and amounts with those of the contributing source payments.

    A payment row's fan-out is the product of its matching rental rows, inventory versions and staff versions.
    Joining version counts instead of the versions themselves avoids materializing the fan-out.
    """
    payment_df = sources["payment"]
    rental_df = sources["rental"]
    rental_counts_df = aggregate(
        rental_df, ["rental_id", "inventory_id"], "count(*) AS rental_rows"
    )
    rental_counts_df = lookup_join(
        rental_counts_df,
        _count_versions(dim_inventory_df, "inventory"),
        "inventory_id",
        keys_from=rental_df,
    )
    payment_totals_df = aggregate(
        cluster_by_key(
            payment_df.filter(calendar.covers("payment_date")), "rental_id", payment_df
        ),
        [
            "payment_id",
            f"{to_date_expr('payment_date')} AS day",
            "rental_id",
            "staff_id",
        ],
        "count(*) AS payment_rows",
        f"{total('amount')} AS amount",
    )
    matched_df = lookup_join(
        payment_totals_df, rental_counts_df, "rental_id", keys_from=payment_df
    )
    matched_df = lookup_join(
        matched_df,
        _count_versions(dim_staff_df, "staff"),
        "staff_id",
        keys_from=payment_df,
    )
    fanout_expr = "rental_rows * inventory_versions * staff_versions"
    # Payment rows that share these keys are aggregated into the same fact rows.
    payment_fanout_df = aggregate(
        matched_df,
        ["payment_id", "day", "inventory_id", "staff_id"],
        "max(inventory_versions * staff_versions) AS fact_rows",
        f"sum(amount * ({fanout_expr})) AS fact_amount",
        "sum(payment_rows) AS source_rows",
        "sum(amount) AS source_amount",
        f"sum(if({fanout_expr} > 1, payment_rows, 0)) AS multiplied_rows",
        f"max({fanout_expr}) AS max_matches",
    )
    return aggregate(
        payment_fanout_df,
        [f"{month_start('day')} AS month_start"],
        "sum(fact_rows) AS fact_rows",
        f"{amount_or_zero('sum(fact_amount)')} AS fact_amount",
        "sum(source_rows) AS source_rows",
        f"{amount_or_zero('sum(source_amount)')} AS source_amount",
        "sum(multiplied_rows) AS multiplied_rows",
        "max(max_matches) AS max_matches",
    ).selectExpr(
        "*", f"CAST(fact_amount - source_amount AS {TOTAL_TYPE}) AS overstated_amount"
    )


def reconcile_fact_amounts(
    fact_payment_df: DataFrame, fact_rental_df: DataFrame, dim_inventory_df: DataFrame
) -> DataFrame:
    """Return the inventory versions whose total amounts differ between the payment and rental facts.

    Some mismatches are expected because the two facts join on different dates and staff members.
    """
    combined_df = fact_payment_df.selectExpr(
        "inventory_fk", "amount", "true AS is_payment"
    ).union(fact_rental_df.selectExpr("inventory_fk", "amount", "false"))
    totals_df = aggregate(
        combined_df,
        ["inventory_fk AS inventory_pk"],
        "count_if(is_payment) AS payment_rows",
        "count_if(NOT is_payment) AS rental_rows",
        f"{amount_or_zero('sum(if(is_payment, amount, NULL))')} AS payment_amount",
        f"{amount_or_zero('sum(if(is_payment, NULL, amount))')} AS rental_amount",
    ).selectExpr(
        "*", f"CAST(payment_amount - rental_amount AS {TOTAL_TYPE}) AS difference"
    )
    versions_df = dim_inventory_df.selectExpr(
        "inventory_pk", "inventory_id", "version_no AS inventory_version"
    )
    return versions_df.join(totals_df.filter("difference != 0"), "inventory_pk").drop(
        "inventory_pk"
    )
