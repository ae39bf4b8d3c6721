"""Tests that sketch-based jobs match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from starloom.quality.jobs import approx_hot_keys
from starloom.reports.jobs import approx_active_customers, approx_loan_time_quantiles
from tests.support import query_duckdb_rows, collect_sorted


def test_active_customer_estimates_are_within_five_percent(spark, source_dir):
    exact_sql = """
        SELECT period, count(*), count(DISTINCT customer_id), count(DISTINCT inventory_id)
        FROM (SELECT *, unnest([strftime(rental_date, '%Y-%m'), strftime(rental_date, '%Y'), 'all']) AS period
              FROM rental WHERE rental_date::DATE BETWEEN '2007-01-01' AND '2026-01-01')
        GROUP BY period ORDER BY period"""
    estimates = collect_sorted(approx_active_customers(spark, source_dir))
    for estimate, expected in zip(
        estimates, query_duckdb_rows(source_dir, exact_sql), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_loan_time_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, source_dir
):
    exact_sql = """
        SELECT rental_duration, list_sort(list((epoch_us(return_date) - epoch_us(rental_date)) // 1000000))
        FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
        WHERE return_date >= rental_date GROUP BY 1 ORDER BY 1"""
    estimates = collect_sorted(approx_loan_time_quantiles(spark, source_dir))
    for estimate, (duration, loan_times) in zip(
        estimates, query_duckdb_rows(source_dir, exact_sql), strict=True
    ):
        assert estimate[:2] == (duration, len(loan_times))
        for value, quantile in zip(estimate[2:], (0.5, 0.9, 0.99), strict=True):
            lower_rank = bisect_left(loan_times, value)
            upper_rank = bisect_right(loan_times, value)
            assert (
                lower_rank < upper_rank
                and lower_rank / len(loan_times) - 0.005
                <= quantile
                <= upper_rank / len(loan_times) + 0.005
            )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, source_dir
):
    exact_sql = """
        SELECT name, value, count(*) / (SELECT count(*) FROM payment)
        FROM (UNPIVOT payment ON staff_id, customer_id, rental_id) GROUP BY name, value"""
    exact_shares = {
        (column, value): share
        for column, value, share in query_duckdb_rows(source_dir, exact_sql)
    }
    estimated_shares = {
        (column, value): row_count / total
        for column, value, row_count, total in collect_sorted(
            approx_hot_keys(spark, source_dir)
        )
    }

    assert estimated_shares and estimated_shares.keys() >= {
        key for key, share in exact_shares.items() if share >= 0.01
    }
    assert all(
        exact_shares[key] >= 0.005 and abs(share - exact_shares[key]) <= 0.005
        for key, share in estimated_shares.items()
    )
