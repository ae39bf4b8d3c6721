"""Revenue reports by period, city, film and staff member.

Exact duplicate payments are counted once, and refunds are negative amounts.
``dim_inventory`` and ``dim_staff`` are the SCD Type 2 dimensions, as stored in the warehouse.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import amount_or_zero, total
from starloom.functions.times import (
    DateRange,
    date_literal,
    to_date_expr,
    is_weekend,
    to_month_index,
    month_start,
)
from starloom.operators.frames import aggregate
from starloom.operators.ordered import with_rank
from starloom.operators.validity import join_version_as_of
from starloom.plans.calendar import days
from starloom.plans.point_in_time import (
    join_payments_to_inventory,
    join_payments_to_versions,
)
from starloom.sources.rentals import deduplicate_rentals

YEAR_OVER_YEAR_OFFSET_DAYS = 364


def build_calendar_rollup(payment: DataFrame, date_range: DateRange) -> DataFrame:
    """Roll up payments by month, quarter, year and overall.

    Reports payment count, revenue, refunds, weekend revenue and an exact count of distinct paying customers.
    """
    by_customer = aggregate(
        payment.filter(date_range.covers("payment_date")).distinct(),
        ["customer_id", f"{to_month_index('payment_date')} AS month"],
        "count(*) AS payments",
        f"{total('amount')} AS revenue",
        f"{total('amount')} FILTER (WHERE amount < 0) AS refunds",
        f"{total('amount')} FILTER (WHERE {is_weekend('payment_date')}) AS weekend_revenue",
    )
    # Count each customer only in their first paying month of a period. This makes the distinct
    # customer count additive, and each window partition holds just one row per month.
    periods_expr = """stack(4,
        'month', month, previous,
        'quarter', int(month DIV 3), int(previous DIV 3),
        'year', int(month DIV 12), int(previous DIV 12),
        'all', 0, previous * 0
    ) AS (grain, number, previous_number)"""
    period_label_expr = """CASE grain
        WHEN 'month' THEN format_string('%04d-%02d', number DIV 12, number % 12 + 1)
        WHEN 'quarter' THEN format_string('%04d-Q%d', number DIV 4, number % 4 + 1)
        WHEN 'year' THEN format_string('%04d', number)
        ELSE 'all'
    END"""
    lagged = by_customer.selectExpr(
        "*", "lag(month) OVER (PARTITION BY customer_id ORDER BY month) AS previous"
    )
    return aggregate(
        lagged.selectExpr("*", periods_expr),
        ["grain", "number"],
        "sum(payments) AS payments",
        *(
            f"{amount_or_zero(f'sum({column})')} AS {column}"
            for column in ("revenue", "refunds", "weekend_revenue")
        ),
        "count_if(NOT number <=> previous_number) AS customers",
    ).selectExpr(f"{period_label_expr} AS period", "* EXCEPT (number)")


def compute_daily_trend(payment: DataFrame, date_range: DateRange) -> DataFrame:
    """Return daily, rolling 7-day, year-to-date and prior-year (52 weeks earlier) revenue for each day in the range."""
    payments = payment.filter(date_range.covers("payment_date")).distinct()
    daily = aggregate(
        payments,
        [f"{to_date_expr('payment_date')} AS day"],
        f"{total('amount')} AS revenue",
    )
    # Explode each day's revenue to the dates it contributes to, avoiding an unpartitioned window over the calendar.
    trailing_totals = aggregate(
        daily.selectExpr(
            "*",
            f"explode(array_append(sequence(0, 6), {YEAR_OVER_YEAR_OFFSET_DAYS})) AS age",
        ),
        ["date_add(day, age) AS date_actual"],
        "sum(revenue) FILTER (WHERE age = 0) AS today",
        "sum(revenue) FILTER (WHERE age < 7) AS week",
        f"sum(revenue) FILTER (WHERE age = {YEAR_OVER_YEAR_OFFSET_DAYS}) AS year_ago",
    )
    has_prior_year = f"datediff(date_actual, {date_literal(date_range.first)}) >= {YEAR_OVER_YEAR_OFFSET_DAYS}"
    return (
        days(payment.sparkSession, date_range)
        .join(trailing_totals, "date_actual", "left")
        .selectExpr(
            "date_actual",
            f"{amount_or_zero('today')} AS revenue",
            f"{amount_or_zero('week')} AS revenue_7d",
            f"{amount_or_zero('sum(today) OVER (PARTITION BY year(date_actual) ORDER BY date_actual)')} AS revenue_ytd",
            f"if({has_prior_year}, {amount_or_zero('year_ago')}, NULL) AS revenue_prior_year",
        )
    )


def build_city_rating_cube(
    payment: DataFrame,
    rental: DataFrame,
    dim_inventory: DataFrame,
    dim_staff: DataFrame,
    date_range: DateRange,
) -> DataFrame:
    """Aggregate payments and revenue by staff city and film rating, both point-in-time, with all subtotals.

    Missing values are labeled ``unknown``, and rolled-up columns are labeled ``*``.
    """
    payments = payment.filter(date_range.covers("payment_date"))
    enriched = join_payments_to_versions(
        payments, rental, dim_inventory, ["rating"], dim_staff, ["city_name"]
    )
    by_city_rating = aggregate(
        enriched.fillna("unknown", ["city_name", "rating"]),
        ["city_name", "rating"],
        "count(*) AS payments",
        f"{total('amount')} AS revenue",
    )
    grain_expr = "array('city_rating', 'city', 'rating', 'all')[CAST(grouping_id() AS INT)] AS grain"
    return (
        by_city_rating.cube("city_name", "rating")
        .agg(
            *map(
                F.expr,
                [
                    grain_expr,
                    "sum(payments) AS payments",
                    f"{amount_or_zero('sum(revenue)')} AS revenue",
                ],
            )
        )
        .fillna("*", ["city_name", "rating"])
        .select("grain", "city_name", "rating", "payments", "revenue")
    )


def rank_top_films(
    payment: DataFrame,
    rental: DataFrame,
    dim_inventory: DataFrame,
    date_range: DateRange,
    top_n: int,
) -> DataFrame:
    """Return each month's ``top_n`` films by revenue with their paid rental counts, breaking ties by lowest ID."""
    payments = join_payments_to_inventory(
        payment.filter(date_range.covers("payment_date")),
        rental,
        dim_inventory,
        ["film_id"],
        "inner",
    )
    film_revenue = aggregate(
        payments,
        [f"{month_start('payment_date')} AS month_start", "film_id"],
        f"{total('amount')} AS revenue",
        "count(DISTINCT rental_id) AS rentals",
    )
    # The rank limit is applied in each task before the shuffle, so no task sorts a whole month.
    rank_expr = "row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, film_id) AS film_rank"
    top_films = film_revenue.selectExpr("*", rank_expr).filter(f"film_rank <= {top_n}")
    # Join titles last to keep them out of the large shuffles. Renamed films use their latest title.
    titles = aggregate(
        dim_inventory,
        ["film_id"],
        "max_by(title, struct(effective_date_from, title)) AS title",
    )
    with_titles = top_films.join(titles, "film_id", "left")
    return with_titles.select(
        "month_start", "film_rank", "film_id", "title", "revenue", "rentals"
    )


def build_staff_scorecard(
    payment: DataFrame, rental: DataFrame, dim_staff: DataFrame, date_range: DateRange
) -> DataFrame:
    """Aggregate rentals, payments and revenue by month, staff member and their city at the time of the event.

    Staff are ranked by revenue within each month and city.
    """
    payments = payment.distinct().selectExpr(
        "staff_id", "payment_date AS time", "amount"
    )
    rentals = deduplicate_rentals(rental).selectExpr(
        "staff_id", "rental_date AS time", "NULL AS amount"
    )
    events = payments.union(rentals).filter(date_range.covers("time"))
    staff_ids = payment.select("staff_id").union(rental.select("staff_id"))
    monthly = aggregate(
        join_version_as_of(
            events,
            "time",
            dim_staff,
            "staff_id",
            ["city_name"],
            "inner",
            keys_from=staff_ids,
        ),
        [f"{month_start('time')} AS month_start", "staff_id", "city_name"],
        "count_if(amount IS NULL) AS rentals",
        "count(amount) AS payments",
        f"{amount_or_zero(total('amount'))} AS revenue",
    )
    return with_rank(monthly, "city_rank", ["month_start", "city_name"], "-revenue")
