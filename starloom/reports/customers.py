"""Customer activity and cohort retention reports."""

from pyspark.sql import DataFrame

from starloom.functions.times import (
    DateRange,
    to_date_expr,
    to_month_index,
    month_start,
)
from starloom.operators.frames import aggregate
from starloom.schema.spec import Field, Table
from starloom.sources.rentals import deduplicate_rentals

SKETCH_BITS = 14
"""A HyperLogLog sketch of 2 ** 14 registers takes at most 16 KiB, and its standard error is 0.8%."""

DAILY_ACTIVITY = Table(
    "summary.daily_activity",
    [
        Field("day", "date"),
        Field("rental_rows", "bigint"),
        Field("customers", "binary"),
        Field("discs", "binary"),
    ],
)


def compute_cohort_retention(rental: DataFrame, date_range: DateRange) -> DataFrame:
    """Compute the rental count and retention rate by cohort (month of first rental) and months since."""
    rentals = deduplicate_rentals(rental.filter(date_range.covers("rental_date")))
    # Pre-aggregate to one row per customer and month so even the walk-in account's window partition stays small.
    customer_months = aggregate(
        rentals,
        ["customer_id", f"{month_start('rental_date')} AS month"],
        "count(*) AS rentals",
    )
    cohort_activity = aggregate(
        customer_months.selectExpr(
            "*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month"
        ),
        [
            "cohort_month",
            f"{to_month_index('month')} - {to_month_index('cohort_month')} AS months_since",
        ],
        "sum(rentals) AS rentals",
        "count(*) AS active_customers",
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    with_cohort_size = cohort_activity.selectExpr(
        "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
    )
    return with_cohort_size.selectExpr(
        "*", "active_customers / cohort_size AS retention"
    )


def aggregate_daily_activity(rental: DataFrame, date_range: DateRange) -> DataFrame:
    """Aggregate rentals into daily row counts and mergeable HyperLogLog sketches of customers and discs."""
    return aggregate(
        rental.filter(date_range.covers("rental_date")),
        [f"{to_date_expr('rental_date')} AS day"],
        "count(*) AS rental_rows",
        f"hll_sketch_agg(customer_id, {SKETCH_BITS}) AS customers",
        f"hll_sketch_agg(inventory_id, {SKETCH_BITS}) AS discs",
    )


def rollup_activity_by_period(daily_activity: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_daily_activity`` by month, by year and overall.

    Returns each period's rental row count and approximate distinct counts of customers and discs.
    """
    period_expr = "explode(array(left(CAST(day AS STRING), 7), left(CAST(day AS STRING), 4), 'all')) AS period"
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg({column})) AS {column}"
        for column in ("customers", "discs")
    )
    return aggregate(
        daily_activity.selectExpr("*", period_expr),
        ["period"],
        "sum(rental_rows) AS rental_rows",
        *estimate_exprs,
    )
