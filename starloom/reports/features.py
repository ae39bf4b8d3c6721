"""Revenue by special feature, allocated through a weighted bridge table because a film can have many features."""

from pyspark.sql import DataFrame

from starloom.functions.money import amount_or_zero, total
from starloom.functions.times import DateRange, month_start
from starloom.operators.frames import aggregate
from starloom.plans.point_in_time import join_payments_to_inventory
from starloom.schema.spec import Field, Table

NO_FEATURE = "(none)"

FEATURE_BRIDGE = Table(
    "core.bridge_film_feature",
    [Field("film_id", "bigint"), Field("feature", "string"), Field("weight", "double")],
)


def build_feature_bridge(film: DataFrame) -> DataFrame:
    """Build one row per film and distinct feature (or ``NO_FEATURE``), with equal weights that sum to 1 per film."""
    features_expr = "array_distinct(array_compact(special_features))"
    film_features = film.selectExpr(
        "film_id",
        f"if(size({features_expr}) > 0, {features_expr}, array('{NO_FEATURE}')) AS features",
    )
    return film_features.selectExpr(
        "film_id", "explode(features) AS feature", "1D / size(features) AS weight"
    )


def compute_feature_revenue(
    payment: DataFrame,
    rental: DataFrame,
    inventory_versions: DataFrame,
    bridge: DataFrame,
    date_range: DateRange,
) -> DataFrame:
    """Compute film and payment counts, full revenue and weighted revenue per month and feature.

    Payments are pre-aggregated by film and month, so the bridge join fans out those rows rather than every payment.
    """
    film_payments = join_payments_to_inventory(
        payment.filter(date_range.covers("payment_date")),
        rental,
        inventory_versions,
        ["film_id"],
        "inner",
    )
    monthly_film_revenue = aggregate(
        film_payments,
        [f"{month_start('payment_date')} AS month_start", "film_id"],
        "count(*) AS payments",
        f"{total('amount')} AS revenue",
    )
    return aggregate(
        monthly_film_revenue.join(bridge, "film_id"),
        ["month_start", "feature"],
        "count(*) AS films",
        "sum(payments) AS payments",
        f"{amount_or_zero('sum(revenue)')} AS full_revenue",
        "sum(revenue * weight) AS allocated_revenue",
    )
