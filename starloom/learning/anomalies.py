"""Detect anomalies in each employee's daily refunds, corrections and takings.

An employee's baseline is estimated from all their other days and shrunk towards the chain-wide mean, so
new employees are compared with their colleagues. Scores are expressed in standard deviations.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame

from starloom.functions.money import amount_or_zero, total
from starloom.functions.times import to_date_expr
from starloom.operators.frames import aggregate, count_duplicates
from starloom.operators.skew import cluster_by_key, estimate_task_count
from starloom.storage.scratch import materialize_with_metric

GLOBAL_PRIOR_WEIGHT = 200
"""Weight of the chain-wide prior, as an equivalent number of the employee's own payments."""

SCORE_STEP = 0.25
SCORE_STEPS = 16
"""Number of score steps on either side of zero, each a quarter of a standard deviation."""

_MAGNITUDE = "abs(double(amount))"


def _magnitude_normal_score(payment: DataFrame) -> str:
    """Build an expression that maps ``magnitude`` to its rank-based normal score among all payments.

    Amounts are long-tailed, and large replacement fees are routine. Ranking scores an amount by its rarity
    instead. Exact percentiles need one counter per distinct amount, which the column type limits to 100,000.
    """
    quantile_levels = ", ".join(
        f"{NormalDist().cdf(n * SCORE_STEP)}D"
        for n in range(-SCORE_STEPS, SCORE_STEPS + 1)
    )
    magnitude_counts = count_duplicates(
        payment.selectExpr(f"{_MAGNITUDE} AS magnitude")
    )
    quantiles = magnitude_counts.selectExpr(
        f"percentile(magnitude, array({quantile_levels}), copies)"
    ).first()[0] or [0]
    return f"({' + '.join(f'signum(magnitude - {quantile}D)' for quantile in quantiles)}) * {SCORE_STEP / 2}D"


def aggregate_employee_days(payment: DataFrame) -> DataFrame:
    """Aggregate distinct payments, refunds, corrections, takings and normal score moments per employee and day.

    Every row after the earliest for a ``payment_id`` counts as a correction.
    """
    clustered_payments = cluster_by_key(
        payment, "payment_id", tasks=estimate_task_count(payment)
    )
    distinct_payments = clustered_payments.distinct().selectExpr(
        "payment_date", "staff_id", "amount", f"{_MAGNITUDE} AS magnitude"
    )
    scored_payments = distinct_payments.selectExpr(
        "* EXCEPT (magnitude)", f"{_magnitude_normal_score(payment)} AS size"
    )
    original_payments = aggregate(
        clustered_payments,
        ["payment_id"],
        "min(struct(payment_date, staff_id)) AS first",
    ).select("first.*")
    return aggregate(
        scored_payments.unionByName(original_payments, allowMissingColumns=True),
        ["staff_id", f"{to_date_expr('payment_date')} AS payment_day"],
        "count(amount) AS payments",
        "count_if(amount < 0) AS refunds",
        "count(amount) - count_if(amount IS NULL) AS corrections",
        f"{amount_or_zero(total('amount'))} AS takings",
        "sum(size) AS size",
        "sum(size * size) AS size_squared",
    )


def poisson_excess_score(count_col: str) -> str:
    """Score a count by the square root of its Poisson deviance if it exceeds ``expected_<count_col>``, otherwise 0."""
    expected_col = f"expected_{count_col}"
    deviance = f"2 * ({count_col} * ln({count_col} / {expected_col}) - {count_col} + {expected_col})"
    return f"if({count_col} > {expected_col}, sqrt(greatest({deviance}, 0)), 0)"


def score_employee_days(
    payment: DataFrame, staff: DataFrame, threshold: float
) -> DataFrame:
    """Compute refund, correction and takings scores per employee and day.

    ``is_anomaly`` is true if any score reaches ``threshold``, and ``reason`` then names the highest one.
    ``store_id`` and ``was_employed``, derived from the employee's ``deleted`` timestamp, are included for triage.
    """
    measures = ("refunds", "corrections", "size", "size_squared")
    mean_exprs = ", ".join(
        f"coalesce(sum({measure}) / sum(payments), 0) AS {measure}"
        for measure in measures
    )
    employee_days, global_means = materialize_with_metric(
        aggregate_employee_days(payment), f"struct({mean_exprs})"
    )
    variance = max(global_means.size_squared - global_means.size**2, 1e-6)

    def build_expected_expr(measure: str) -> str:
        # With one row per day, each window partition stays small, even for the self-service account.
        other_days_total, other_days_payments = (
            f"sum({name}) OVER (PARTITION BY staff_id) - {name}"
            for name in (measure, "payments")
        )
        smoothed_mean = f"({other_days_total} + {GLOBAL_PRIOR_WEIGHT * global_means[measure]}D) / ({other_days_payments} + {GLOBAL_PRIOR_WEIGHT})"
        return f"payments * {smoothed_mean} AS expected_{measure}"

    scored_days = employee_days.selectExpr(
        "*", *map(build_expected_expr, measures[:3])
    ).selectExpr(
        "* EXCEPT (size, size_squared, expected_size)",
        f"{poisson_excess_score('refunds')} AS refund_score",
        f"{poisson_excess_score('corrections')} AS correction_score",
        f"abs(size - expected_size) / sqrt(payments * {variance}D) AS takings_score",
    )
    max_score = "greatest(refund_score, correction_score, takings_score)"
    reason = f"""CASE {max_score}
        WHEN refund_score THEN 'refunds' WHEN correction_score THEN 'corrections' ELSE 'takings'
    END"""
    return scored_days.join(staff, "staff_id", "left").selectExpr(
        *scored_days.columns,
        f"{max_score} >= {threshold} AS is_anomaly",
        f"if({max_score} >= {threshold}, {reason}, NULL) AS reason",
        "store_id",
        f"store_id IS NOT NULL AND coalesce(payment_day <= {to_date_expr('deleted')}, true) AS was_employed",
    )
