"""Jobs that train a model on the tables in ``source_dir`` and return its predictions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.times import time_literal
from starloom.learning.anomalies import score_employee_days
from starloom.learning.demand import forecast_demand
from starloom.learning.journal import score_journal_days
from starloom.learning.late_returns import train_and_score_rentals
from starloom.learning.recommendations import recommend_films
from starloom.learning.segments import compute_rfm_metrics, with_segment
from starloom.settings import CALENDAR, TRAINING_CUTOFF
from starloom.sources.tables import Sources

ANOMALY_THRESHOLD = 3.5
"""Number of standard deviations from the expected value at which a day is flagged."""


def late_return_model(
    spark: SparkSession, source_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict late returns at checkout to target reminders, training on returns before ``cutoff``.

    Returns one row per later rental, with its late-return probability and the actual outcome where known.
    """
    sources = Sources.in_folder(spark, source_dir)
    return train_and_score_rentals(
        sources["rental"], sources["inventory"], sources["film"], cutoff
    )


def film_recommendations(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Recommend films each customer has not rented, based on rentals that started before ``cutoff``.

    Returns up to ``count`` rows per customer, ranked best first.
    """
    sources = Sources.in_folder(spark, source_dir)
    return recommend_films(
        sources["rental"].filter(f"rental_date < {time_literal(cutoff)}"),
        sources["inventory"],
        count,
    )


def store_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    start: date = date(2025, 12, 1),
    horizon: int = 28,
) -> DataFrame:
    """Forecast rentals for ``horizon`` days from ``start``, for staffing and inventory planning.

    Returns one row per store and day, with the forecast and actual rentals.
    """
    sources = Sources.in_folder(spark, source_dir)
    return forecast_demand(
        sources["rental"], sources["inventory"], sources["store"], start, horizon
    )


def customer_segments(
    spark: SparkSession, source_dir: str, segments: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM) for targeted marketing.

    Returns one row per customer with their metrics and segment. Higher-numbered segments spend more.
    """
    sources = Sources.in_folder(spark, source_dir)
    return with_segment(
        compute_rfm_metrics(sources["rental"], sources["payment"], CALENDAR), segments
    )


def staff_payment_anomalies(
    spark: SparkSession, source_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Flag employee days with anomalous refunds, corrections or amounts for audit.

    Returns one row per employee and day with three scores. ``is_anomaly`` and ``reason`` mark the rows to review.
    """
    sources = Sources.in_folder(spark, source_dir)
    return score_employee_days(sources["payment"], sources["staff"], threshold)


def manual_entry_anomalies(
    spark: SparkSession, source_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Flag spikes in the ``manual_payment`` journal for audit, allowing for employees who routinely make such entries.

    Returns one row per employee, day and entry kind, with the employee's baseline count and an anomaly score.
    """
    sources = Sources.in_folder(spark, source_dir)
    return score_journal_days(sources["manual_payment"], sources["payment"], threshold)
