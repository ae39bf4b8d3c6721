"""Tests that the models outperform naive baselines on held-out data without data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from starloom.functions.times import time_literal
from starloom.learning import jobs
from starloom.learning.anomalies import score_employee_days
from starloom.learning.demand import forecast_total_demand, forecast_demand
from starloom.learning.journal import score_journal_days
from starloom.learning.late_returns import train_and_score_rentals
from starloom.learning.recommendations import GLOBAL_PRIOR_WEIGHT
from starloom.learning.segments import with_segment
from starloom.settings import TRAINING_CUTOFF
from starloom.sources.tables import Sources
from tests.support import (
    at,
    query_duckdb_rows,
    collect_sorted,
    get_sample_dir,
    make_sources,
)

FILM_RENTALS = "(SELECT DISTINCT * FROM rental) JOIN inventory USING (inventory_id)"


def test_every_holdout_rental_is_labelled_and_scored(spark, source_dir):
    labels_sql = f"""
        SELECT rental_id, if(return_date >= rental_date, return_date::DATE - rental_date::DATE > rental_duration, NULL)
        FROM {FILM_RENTALS} JOIN film USING (film_id) WHERE rental_date >= '2025-07-01' ORDER BY 1"""
    predictions = collect_sorted(jobs.late_return_model(spark, source_dir))
    assert [row[:2] for row in predictions] == query_duckdb_rows(source_dir, labels_sql)
    assert all(0 < row[2] < 1 for row in predictions)


def test_late_return_model_meets_auc_threshold_without_leakage(spark, sample):
    scored_df = jobs.late_return_model(spark, sample)
    labelled_pdf = scored_df.where("is_late IS NOT NULL").toPandas()
    late_count = labelled_pdf.is_late.sum()
    ranks = labelled_pdf.late_probability.rank()
    assert (ranks[labelled_pdf.is_late].sum() - late_count * (late_count + 1) / 2) / (
        late_count * (len(labelled_pdf) - late_count)
    ) > 0.78

    sources = Sources.in_folder(spark, sample)
    cutoff = time_literal(TRAINING_CUTOFF)
    masked_rental_df = sources["rental"].selectExpr(
        "* EXCEPT (return_date)",
        f"if(return_date < {cutoff}, return_date, NULL) AS return_date",
    )
    rescored_df = train_and_score_rentals(
        masked_rental_df, sources["inventory"], sources["film"], TRAINING_CUTOFF
    )
    assert dict(collect_sorted(rescored_df.drop("is_late"))) == pytest.approx(
        dict(collect_sorted(scored_df.drop("is_late")))
    )


def test_recommendations_match_brute_force_scoring(spark, source_dir):
    training_sql = f"""
        SELECT customer_id, film_id, arg_max(store_id, rental_id) FROM {FILM_RENTALS}
        WHERE rental_date < '2025-07-01' GROUP BY ALL"""
    training_rows = query_duckdb_rows(source_dir, training_sql)
    global_counts = Counter(film for _, film, _ in training_rows)
    store_counts = Counter(row[1:] for row in training_rows)
    films_by_customer = defaultdict(dict)
    recommendations = defaultdict(list)
    for customer, film, store in training_rows:
        films_by_customer[customer][film] = store
    for customer, *entry in collect_sorted(
        jobs.film_recommendations(spark, source_dir)
    ):
        recommendations[customer].append(entry)

    assert recommendations.keys() <= films_by_customer.keys()
    for customer, films in films_by_customer.items():
        _, home_store = max(
            (count, store) for store, count in Counter(films.values()).items()
        )
        scores = {
            f: store_counts[f, home_store]
            + GLOBAL_PRIOR_WEIGHT / len(films_by_customer) * global_counts[f]
            for f in global_counts
            if f not in films
        }
        top_films = sorted(scores, key=lambda film: (-scores[film], film))[:10]
        assert recommendations[customer] == [
            [rank, film, scores[film]] for rank, film in enumerate(top_films, 1)
        ]


def test_recommendations_outperform_popularity_baseline(spark, sample):
    hits_sql = f"""
        WITH seen AS (SELECT DISTINCT customer_id, film_id FROM {FILM_RENTALS} WHERE rental_date < '2025-07-01'),
        later AS (SELECT customer_id, film_id FROM {FILM_RENTALS} WHERE rental_date >= '2025-07-01'),
        popular AS (
            SELECT * FROM (
                FROM (SELECT DISTINCT customer_id FROM seen), (SELECT film_id, count(*) AS n FROM seen GROUP BY 1))
            ANTI JOIN seen USING (customer_id, film_id)
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, film_id) <= 10)
        SELECT (SELECT count(*) FROM recommended SEMI JOIN later USING (customer_id, film_id)) AS model,
               (SELECT count(*) FROM popular SEMI JOIN later USING (customer_id, film_id)) AS baseline"""
    ((model_hits, baseline_hits),) = query_duckdb_rows(
        sample, hits_sql, recommended=jobs.film_recommendations(spark, sample).toArrow()
    )
    assert model_hits > 1.1 * baseline_hits


def test_forecast_outperforms_seasonal_naive_baseline_without_leakage(spark, sample):
    daily_demand_sql = (
        f"SELECT store_id, rental_date::DATE, count(*) FROM {FILM_RENTALS} GROUP BY ALL"
    )
    demand = Counter(
        {
            (store, day): n
            for store, day, n in query_duckdb_rows(sample, daily_demand_sql)
        }
    )
    start = date(2025, 12, 1)
    sources = Sources.in_folder(spark, sample)
    rows = collect_sorted(jobs.store_demand_forecast(spark, sample))
    actual, forecast = np.array([row[2:] for row in rows]).T
    baseline = [
        demand[store, start + timedelta((day - start).days % 7 - 7)]
        for store, day, *_ in rows
    ]

    assert len(rows) == 28 * sources["store"].count()
    assert list(actual) == [demand[row[:2]] for row in rows]
    assert forecast.min() >= 0 and forecast.sum() == pytest.approx(
        actual.sum(), rel=0.15
    )
    assert ((forecast - actual) ** 2).sum() < 0.6 * ((baseline - actual) ** 2).sum()

    history_df = sources["rental"].where("rental_date < '2025-12-01'")
    history_only_forecast = collect_sorted(
        forecast_demand(history_df, sources["inventory"], sources["store"], start, 28)
    )
    assert [row[3] for row in history_only_forecast] == pytest.approx(list(forecast))


@pytest.mark.parametrize("history_days", [14, 370, 546, 2000])
def test_forecast_reproduces_constant_weekly_pattern(history_days):
    weekly_pattern = [10, 0, 10, 10, 30, 50, 20]
    assert forecast_total_demand(
        {day: weekly_pattern[day % 7] for day in range(-history_days, 0)}, 14
    ) == pytest.approx(weekly_pattern * 2)


def test_forecast_uses_full_history_and_varies_smoothly_with_history_length():
    rentals = {
        day: round(300 + day / 10 + 80 * np.sin(day * 2 * np.pi / 364))
        for day in range(-900, 0)
    }

    def sum_forecast(history_days, overrides=None):
        return sum(
            forecast_total_demand(
                {day: rentals[day] for day in range(-history_days, 0)}
                | (overrides or {}),
                28,
            )
        )

    totals = np.array([sum_forecast(history_days) for history_days in range(300, 900)])
    assert np.abs(np.diff(totals)).max() < 0.005 * totals.min()
    assert sum_forecast(900, overrides={-800: 5000}) != pytest.approx(
        sum_forecast(900), rel=1e-6
    )
    assert sum_forecast(400, overrides={-9400: 50}) == pytest.approx(
        sum_forecast(400), rel=1e-3
    ), "a reset clock does no harm"


def test_customer_rfm_metrics_are_exact(spark, source_dir):
    rfm_sql = """
        SELECT customer_id, DATE '2026-01-01' - max(rental_date)::DATE, count(DISTINCT rental_id),
               (SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM payment) p
                WHERE p.customer_id = r.customer_id AND payment_date::DATE BETWEEN '2007-01-01' AND '2026-01-01')
        FROM rental r WHERE rental_date::DATE BETWEEN '2007-01-01' AND '2026-01-01' GROUP BY 1 ORDER BY 1"""
    assert collect_sorted(
        jobs.customer_segments(spark, source_dir).drop("segment")
    ) == query_duckdb_rows(source_dir, rfm_sql)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_compact_and_ordered_by_spend(spark, scale):
    rows = np.array(
        collect_sorted(jobs.customer_segments(spark, get_sample_dir(scale))),
        dtype=float,
    )
    features, labels = np.log1p(rows[:, 1:4].clip(0)), rows[:, 4].astype(int)
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])

    assert set(labels) == set(range(5)) and list(centroids[:, 2]) == sorted(
        centroids[:, 2]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.97
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (features**2).sum()


def test_customers_with_identical_features_share_one_segment(spark):
    customers_df = spark.range(3).selectExpr(
        "id", "5 AS recency_days", "2 AS rentals", "-1.00 AS spent"
    )
    assert collect_sorted(with_segment(customers_df, 5), "segment") == [(0,)] * 3


def test_injected_anomalies_are_flagged_and_anomaly_rate_is_low(spark, sample):
    # Synthetic anomalies: one day each of refunds, corrections and unusually large amounts.
    injected_rows = [
        (10**9 + n, 1, 2, 1, Decimal("-2.99"), at("2023-05-01 10:00")) for n in range(6)
    ]
    injected_rows += [
        (10**9 + 10, 1, 2, 1, Decimal("2.99"), at(f"2023-05-02 1{n}:00"))
        for n in range(6)
    ]
    injected_rows += [
        (10**9 + 20 + n, 1, 2, 1, Decimal("250.00"), at("2023-05-03 10:00"))
        for n in range(3)
    ]
    sources = Sources.in_folder(spark, sample)
    payment_df = sources["payment"].union(
        make_sources(spark, payment=injected_rows)["payment"]
    )
    scored_pdf = score_employee_days(
        payment_df, sources["staff"], jobs.ANOMALY_THRESHOLD
    ).toPandas()

    injected_days_pdf = scored_pdf[
        scored_pdf.payment_day.between(date(2023, 5, 1), date(2023, 5, 3))
    ].sort_values("payment_day")
    assert list(injected_days_pdf.reason) == [
        "refunds",
        "corrections",
        "takings",
    ] and list(injected_days_pdf.corrections) == [0, 5, 0]
    assert scored_pdf.is_anomaly.mean() < 0.01
    assert scored_pdf.payments.sum() == payment_df.distinct().count()


def test_manual_entry_spikes_are_flagged_unless_typical_for_employee(spark):
    # Synthetic data: 40 employees issue one refund each, while employee 1 routinely issues six a day.
    # Employee 2 has two days with six refunds, and employee 1 has one day of corrections.
    daily_refund_counts = (
        [(staff_id, 1, 1) for staff_id in range(10, 50)]
        + [(1, day, 6) for day in range(1, 21)]
        + [(2, 3, 6), (2, 9, 6)]
    )
    refunds = [
        (staff_id, day)
        for staff_id, day, count in daily_refund_counts
        for _ in range(count)
    ]
    refund_rows = [
        (100 + n, 1, staff_id, 1, Decimal(-2), at(f"2025-05-{day:02}"))
        for n, (staff_id, day) in enumerate(refunds)
    ]
    correction_rows = [(n, 1, 1, 1, Decimal(1), at("2025-05-25")) for n in range(6)]
    sources = make_sources(
        spark, manual_payment=refund_rows * 2 + correction_rows, payment=correction_rows
    )

    scored_df = score_journal_days(
        sources["manual_payment"], sources["payment"], jobs.ANOMALY_THRESHOLD
    )
    flagged = collect_sorted(
        scored_df.where("is_anomaly").selectExpr(
            "staff_id", "day(payment_day)", "kind", "entries"
        )
    )
    assert flagged == [
        (1, 25, "correction", 6),
        (2, 3, "refund", 6),
        (2, 9, "refund", 6),
    ]


def test_every_manual_entry_is_scored_and_anomaly_rate_is_low(spark, sample):
    scored_pdf = jobs.manual_entry_anomalies(spark, sample).toPandas()
    assert [(scored_pdf.entries.sum(),)] == query_duckdb_rows(
        sample, "SELECT count(*) FROM (SELECT DISTINCT * FROM manual_payment)"
    )
    assert 0 < scored_pdf.is_anomaly.mean() < 0.1
