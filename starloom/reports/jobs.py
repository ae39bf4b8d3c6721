"""Report jobs over the tables in ``source_dir``; dimension history is derived from the snapshots there."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.dimensions import (
    INVENTORY_DIMENSION,
    STAFF_DIMENSION,
    build_dimension_versions,
)
from starloom.reports import catalogue, customers, features, loans, revenue, stockouts
from starloom.settings import CALENDAR
from starloom.sources.tables import Sources
from starloom.storage.warehouse import Warehouse


def revenue_calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize payments, revenue, refunds, weekend revenue and paying customers for finance.

    Returns one row per month, quarter and year, plus a grand total.
    """
    return revenue.build_calendar_rollup(
        Sources.in_folder(spark, source_dir)["payment"], CALENDAR
    )


def daily_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a daily revenue time series with rolling 7-day, year-to-date and prior-year figures.

    Returns one row per calendar day, zero-filled for days without payments.
    """
    return revenue.compute_daily_trend(
        Sources.in_folder(spark, source_dir)["payment"], CALENDAR
    )


def revenue_city_rating_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a revenue cube by staff city and film rating.

    Returns one row per city and rating, plus subtotals for each and a grand total.
    """
    sources = Sources.in_folder(spark, source_dir)
    return revenue.build_city_rating_cube(
        sources["payment"],
        sources["rental"],
        *build_dimension_versions(sources),
        CALENDAR
    )


def top_films_by_month(
    spark: SparkSession, source_dir: str, count: int = 10
) -> DataFrame:
    """Rank each month's top films by revenue, to guide which titles to stock.

    Returns ``count`` rows per month, with each film's revenue and paid rentals.
    """
    sources = Sources.in_folder(spark, source_dir)
    return revenue.rank_top_films(
        sources["payment"],
        sources["rental"],
        INVENTORY_DIMENSION.versions(sources),
        CALENDAR,
        count,
    )


def film_feature_bridge(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Report revenue by special feature without double counting.

    Writes the bridge table for all films to ``location`` and returns one row per month and feature. Only
    ``allocated_revenue`` is additive across features, since ``full_revenue`` counts a payment in full under each.
    """
    sources = Sources.in_folder(spark, source_dir)
    bridge = Warehouse(spark, location).replace(
        features.FEATURE_BRIDGE, features.build_feature_bridge(sources["film"])
    )
    return features.compute_feature_revenue(
        sources["payment"],
        sources["rental"],
        INVENTORY_DIMENSION.versions(sources),
        bridge,
        CALENDAR,
    )


def staff_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank staff against their peers in the same city each month.

    Returns one row per month, staff member and point-in-time city, with rentals, payments, revenue and rank.
    """
    sources = Sources.in_folder(spark, source_dir)
    return revenue.build_staff_scorecard(
        sources["payment"],
        sources["rental"],
        STAFF_DIMENSION.versions(sources),
        CALENDAR,
    )


def rental_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find overlapping rentals of the same disc, which indicate unrecorded returns or wrong inventory ids.

    Returns one row per overlapping rental, with the number of earlier rentals still open when it started.
    """
    return loans.find_overlapping_rentals(
        Sources.in_folder(spark, source_dir)["rental"]
    )


def disc_utilization(
    spark: SparkSession, source_dir: str, year: int = 2025
) -> DataFrame:
    """Report each disc's utilization, based on its time on loan during ``year``.

    Returns one row per non-deleted disc, with zeros if it was not rented.
    """
    sources = Sources.in_folder(spark, source_dir)
    return loans.compute_utilization(
        sources["inventory"],
        sources["rental"],
        datetime(year, 1, 1),
        datetime(year + 1, 1, 1),
    )


def film_stockouts(spark: SparkSession, source_dir: str, year: int = 2025) -> DataFrame:
    """Report stockout frequency and duration during ``year``, to show where more copies are needed.

    Returns one row per store and film for which all discs were rented out at least once.
    """
    sources = Sources.in_folder(spark, source_dir)
    period = (datetime(year, 1, 1), datetime(year + 1, 1, 1))
    return stockouts.find_stockouts(sources["inventory"], sources["rental"], *period)


def discs_on_loan_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track the number of discs on loan at the end of each day.

    Returns one row per calendar day with counts of started, returned and outstanding rentals.
    """
    return loans.count_daily_loans(
        Sources.in_folder(spark, source_dir)["rental"], CALENDAR
    )


def late_returns_by_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize late returns to identify films whose allowed rental duration is too short.

    Returns one row per film with returned rentals: the late return count, total days late and mean days rented.
    """
    sources = Sources.in_folder(spark, source_dir)
    return loans.summarize_late_returns(
        sources["rental"], INVENTORY_DIMENSION.versions(sources), CALENDAR
    )


def open_rentals_aging(
    spark: SparkSession, source_dir: str, closing: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Build an aging report as of ``closing``, for overdue follow-up and period-end provisions.

    Returns one row per open rental with its due date, amount paid and replacement cost.
    """
    sources = Sources.in_folder(spark, source_dir)
    return loans.find_open_rentals(
        sources["rental"],
        sources["payment"],
        sources["inventory"],
        sources["film"],
        closing,
    )


def approx_loan_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distribution of actual time on loan for each allowed rental duration.

    Returns one row per ``rental_duration`` with approximate 50th, 90th and 99th percentiles in seconds.
    """
    sources = Sources.in_folder(spark, source_dir)
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    return loans.estimate_loan_time_quantiles(
        sources["rental"], sources["inventory"], sources["film"], quantiles
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report customer retention, with cohorts defined by month of first rental.

    Returns one row per cohort and month in which any of its customers rented.
    """
    return customers.compute_cohort_retention(
        Sources.in_folder(spark, source_dir)["rental"], CALENDAR
    )


def approx_active_customers(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate distinct active customers and discs for any period without rescanning the rentals.

    Writes daily HyperLogLog sketches to ``location`` and merges them into one row per month, per year and
    overall. Estimates are accurate to about 1%.
    """
    daily_activity = customers.aggregate_daily_activity(
        Sources.in_folder(spark, source_dir)["rental"], CALENDAR
    )
    return customers.rollup_activity_by_period(
        Warehouse(spark, location).replace(customers.DAILY_ACTIVITY, daily_activity)
    )


def stock_as_of_month_start(
    spark: SparkSession,
    source_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2026, 1, 1),
) -> DataFrame:
    """Reconstruct month-start stock levels from dimension history, since the source overwrites past state.

    Returns one row per month and film with at least one disc in stock.
    """
    inventory_versions = INVENTORY_DIMENSION.versions(
        Sources.in_folder(spark, source_dir)
    )
    return catalogue.count_stock_at_month_start(
        inventory_versions, first_month, last_month
    )


def film_pairs_rented_together(
    spark: SparkSession, source_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find films frequently rented in the same basket, to inform bundles and shelf placement.

    Returns one row per pair in at least ``min_baskets`` baskets; ``lift`` above 1 means the pair co-occurs more
    often than expected by chance.
    """
    sources = Sources.in_folder(spark, source_dir)
    return catalogue.find_films_rented_together(
        sources["rental"], sources["inventory"], min_baskets
    )


def film_next_rental_rank(
    spark: SparkSession, source_dir: str, iterations: int = 20
) -> DataFrame:
    """Score films by PageRank over the transitions between each customer's consecutive rentals.

    Returns one row per rented film with its inbound transition count and score; the scores sum to 1.
    """
    sources = Sources.in_folder(spark, source_dir)
    return catalogue.compute_film_page_rank(
        sources["rental"], sources["inventory"], iterations
    )


def store_transfer_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find networks of stores that share stock, based on disc transfers between them.

    Returns one row per store with its network id and network size.
    """
    sources = Sources.in_folder(spark, source_dir)
    inventory_history = (
        sources["inventory_snapshots"]
        .drop("snapshot_ts")
        .unionByName(sources["inventory"])
    )
    return catalogue.find_transfer_networks(inventory_history, sources["store"])
