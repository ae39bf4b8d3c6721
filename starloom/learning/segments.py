"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import amount_or_zero, total
from starloom.functions.times import DateRange, date_literal, to_date_expr
from starloom.operators.frames import aggregate
from starloom.sources.rentals import deduplicate_rentals
from starloom.storage.scratch import materialize_with_metric

_RFM_FEATURES = ("log1p(recency_days)", "log1p(rentals)", "log1p(greatest(spent, 0))")


def compute_rfm_metrics(
    rental: DataFrame, payment: DataFrame, date_range: DateRange
) -> DataFrame:
    """Compute recency at the end of ``date_range``, rental count and spend for each customer who rented in it."""
    rentals = deduplicate_rentals(
        rental.filter(date_range.covers("rental_date"))
    ).select("customer_id", "rental_date")
    payments = (
        payment.filter(date_range.covers("payment_date"))
        .distinct()
        .select("customer_id", "amount")
    )
    return aggregate(
        rentals.unionByName(payments, allowMissingColumns=True),
        ["customer_id"],
        f"datediff({date_literal(date_range.last)}, {to_date_expr('max(rental_date)')}) AS recency_days",
        "count(rental_date) AS rentals",
        f"{amount_or_zero(total('amount'))} AS spent",
    ).filter("rentals > 0")


def with_segment(rfm_df: DataFrame, num_segments: int, seed: int = 1) -> DataFrame:
    """Add ``segment`` by running k-means on the log-transformed, standardised output of ``compute_rfm_metrics``.

    Segments are numbered from 0 in ascending order of spend. Fewer than ``num_segments`` are produced if there
    are not enough distinct feature vectors.
    """
    stats_expr = ", ".join(
        f"struct(avg({feature}), stddev_pop({feature}))" for feature in _RFM_FEATURES
    )
    materialized_df, (count, *feature_stats) = materialize_with_metric(
        rfm_df, f"struct(count(*), {stats_expr})"
    )
    if not count:
        return materialized_df.selectExpr("*", "0 AS segment")

    scaled_exprs = (
        f"({feature} - {mean}D) / {stddev}D" if stddev > 1e-9 else "0D"
        for feature, (mean, stddev) in zip(_RFM_FEATURES, feature_stats)
    )
    features_df = materialized_df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=60, tol=0.01).fit(features_df)
    cluster_spend = [
        (centroid[-1], cluster_id)
        for cluster_id, centroid in enumerate(model.clusterCenters())
    ]
    segment_ids = ", ".join(
        str(sorted(cluster_spend).index(entry)) for entry in cluster_spend
    )
    return model.transform(features_df).selectExpr(
        *rfm_df.columns, f"array({segment_ids})[prediction] AS segment"
    )
