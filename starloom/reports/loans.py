"""Reports on rental duration, concurrent rentals and overdue discs. Exact duplicates count once unless noted."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from starloom.functions.money import amount_or_zero, total
from starloom.functions.times import (
    DateRange,
    date_literal,
    to_date_expr,
    seconds_between,
    time_literal,
)
from starloom.operators.frames import aggregate
from starloom.operators.ordered import MAX, SUM, with_running_aggregate
from starloom.operators.skew import lookup_join
from starloom.operators.validity import join_version_as_of
from starloom.plans.calendar import days
from starloom.sources.rentals import (
    DAYS_RENTED_EXPR,
    join_inventory_with_film,
    deduplicate_rentals,
)

QUANTILE_ACCURACY = 2_000
"""Accuracy for ``percentile_approx``: the rank error is at most the group's row count divided by this value."""


def find_overlapping_rentals(rental: DataFrame) -> DataFrame:
    """Return rentals that start while earlier rentals of the same disc are open, counted in ``still_out``.

    Uses a running sum per disc (+1 on start, -1 on return) to avoid a self-join. When timestamps tie,
    returns sort before starts.
    """
    has_duration = "(return_date IS NULL OR return_date > rental_date)"
    events_expr = f"stack(2, rental_date, true, if({has_duration}, 1, 0), if({has_duration}, return_date, NULL), false, -1)"
    events = deduplicate_rentals(rental).selectExpr(
        "inventory_id", "rental_id", f"{events_expr} AS (time, is_start, move)"
    )
    running_counts = with_running_aggregate(
        events.filter("time IS NOT NULL"),
        "still_out",
        SUM,
        "move",
        ["inventory_id"],
        ["time", "is_start", "rental_id"],
        keys_from=rental,
    )
    overlapping = running_counts.filter("is_start AND still_out > 0")
    return overlapping.selectExpr(
        "rental_id", "inventory_id", "time AS rental_date", "still_out"
    )


def compute_utilization(
    inventory: DataFrame, rental: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute rental count and time on loan per non-deleted disc from ``start`` to ``end``; overlaps count once."""
    clipped_rentals = rental.selectExpr(
        "rental_id",
        "inventory_id",
        f"greatest(rental_date, {time_literal(start)}) AS begins",
        f"least(return_date, {time_literal(end)}) AS ends",
    ).filter("begins < ends")
    intervals = with_running_aggregate(
        deduplicate_rentals(clipped_rentals),
        "covered",
        MAX,
        "ends",
        ["inventory_id"],
        ["begins", "rental_id"],
        keys_from=clipped_rentals,
    )
    added_duration_expr = "greatest(ends, covered) - greatest(begins, covered)"
    usage = aggregate(
        intervals,
        ["inventory_id"],
        "count(*) AS rentals",
        f"CAST(sum({added_duration_expr}) AS BIGINT) AS seconds",
    )
    return (
        inventory.filter("deleted IS NULL")
        .join(usage, "inventory_id", "left")
        .selectExpr(
            "inventory_id",
            "store_id",
            "coalesce(rentals, 0) AS rentals",
            "coalesce(seconds, 0) AS seconds_on_loan",
            f"coalesce(seconds, 0) / {(end - start).total_seconds()}D AS utilization",
        )
    )


def count_daily_loans(rental: DataFrame, date_range: DateRange) -> DataFrame:
    """Count the rentals started, returned and open at end of day for every day in ``date_range``."""
    valid_rentals = deduplicate_rentals(
        rental.filter("return_date IS NULL OR return_date >= rental_date")
    )
    events = valid_rentals.selectExpr(
        "stack(2, rental_date, true, return_date, false) AS (time, is_start)"
    )
    daily_counts = aggregate(
        events.filter(f"{to_date_expr('time')} <= {date_literal(date_range.last)}"),
        [f"{to_date_expr('time')} AS date_actual"],
        "count_if(is_start) AS started",
        "count_if(NOT is_start) AS returned",
    )
    # Give each year an opening balance from all earlier days so the window can be partitioned by year.
    years_expr = f"sequence({date_range.first.year}, {date_range.last.year})"
    year_starts_expr = f"transform({years_expr}, year -> greatest(make_date(year, 1, 1), {date_literal(date_range.first)}))"
    opening_balances = aggregate(
        daily_counts.selectExpr("*", f"explode({year_starts_expr}) AS opens").filter(
            "date_actual < opens"
        ),
        ["opens AS date_actual"],
        "sum(started - returned) AS opening",
    )
    balance_expr = "sum(opening + started - returned) OVER (PARTITION BY year(date_actual) ORDER BY date_actual)"
    return (
        days(rental.sparkSession, date_range)
        .join(daily_counts, "date_actual", "left")
        .join(opening_balances, "date_actual", "left")
        .fillna(0, ["started", "returned", "opening"])
        .selectExpr("date_actual", "started", "returned", f"{balance_expr} AS on_loan")
    )


def summarize_late_returns(
    rental: DataFrame, inventory_versions: DataFrame, date_range: DateRange
) -> DataFrame:
    """Summarize days rented and late returns per film, using the ``rental_duration`` as of each rental date."""
    is_valid_return = f"{date_range.covers('rental_date')} AND {date_range.covers('return_date')} AND return_date >= rental_date"
    returned_rentals = rental.filter(is_valid_return).selectExpr(
        "rental_id", "inventory_id", "rental_date", f"{DAYS_RENTED_EXPR} AS days"
    )
    film_columns = ["film_id", "rental_duration"]
    return aggregate(
        join_version_as_of(
            deduplicate_rentals(returned_rentals),
            "rental_date",
            inventory_versions,
            "inventory_id",
            film_columns,
            "inner",
            keys_from=returned_rentals,
        ),
        ["film_id"],
        "count(*) AS returned",
        "count_if(days > rental_duration) AS late_returns",
        "sum(greatest(days - rental_duration, 0)) AS late_days",
        "avg(days) AS mean_days",
        "count_if(days > rental_duration) / count(*) AS late_share",
    )


def find_open_rentals(
    rental: DataFrame,
    payment: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return rentals open at ``as_of``, with due date, days overdue, replacement cost and amount paid by then."""
    as_of_expr = time_literal(as_of)
    open_rentals = rental.filter(
        f"rental_date < {as_of_expr} AND (return_date IS NULL OR return_date >= {as_of_expr})"
    )
    deduped_rentals = deduplicate_rentals(
        open_rentals.select("rental_id", "customer_id", "inventory_id", "rental_date")
    )
    # Few rentals are open, so filter payments with a semi join before deduplicating them.
    matched_payments = lookup_join(
        payment.filter(f"payment_date < {as_of_expr}"),
        deduped_rentals.select("rental_id"),
        "rental_id",
        "left_semi",
    )
    payment_totals = aggregate(
        matched_payments.distinct(), ["rental_id"], f"{total('amount')} AS paid"
    )
    film_lookup = join_inventory_with_film(
        inventory, film, "rental_duration", "replacement_cost"
    )
    due_date_expr = f"date_add({to_date_expr('rental_date')}, rental_duration)"
    days_overdue_expr = f"datediff({date_literal(as_of.date())}, {due_date_expr})"
    return lookup_join(
        deduped_rentals.join(payment_totals, "rental_id", "left"),
        film_lookup,
        "inventory_id",
        "left",
        keys_from=open_rentals,
    ).selectExpr(
        "rental_id",
        "customer_id",
        "film_id",
        "replacement_cost",
        f"{due_date_expr} AS due_date",
        f"if({days_overdue_expr} < 0, 0, {days_overdue_expr}) AS days_overdue",
        f"{amount_or_zero('paid')} AS paid",
    )


def estimate_loan_time_quantiles(
    rental: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Count returned rentals and estimate quantiles of seconds on loan per ``rental_duration``, keeping duplicates."""
    returned_rentals = rental.filter("return_date >= rental_date").selectExpr(
        "inventory_id", f"{seconds_between('rental_date', 'return_date')} AS seconds"
    )
    loan_times = lookup_join(
        returned_rentals,
        join_inventory_with_film(inventory, film, "rental_duration").drop("film_id"),
        "inventory_id",
    )
    quantiles_expr = f"percentile_approx(seconds, array({', '.join(map(str, quantiles.values()))}), {QUANTILE_ACCURACY})"
    return aggregate(
        loan_times,
        ["rental_duration"],
        "count(*) AS loans",
        f"{quantiles_expr} AS found",
    ).selectExpr(
        "rental_duration",
        "loans",
        *(f"found[{index}] AS {name}" for index, name in enumerate(quantiles)),
    )
