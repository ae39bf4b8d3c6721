"""Tests for physical plan regressions that hurt performance at scale without changing query results."""

import re

import pytest

from starloom.ingest.jobs import check_numeric_range
from starloom.operators.validity import build_timeline
from starloom.plans.dimensions import INVENTORY_DIMENSION
from starloom.quality.jobs import inventory_snapshot_diff
from starloom.reports import jobs as reports
from starloom.sources.tables import Sources
from tests.support import get_physical_plan


def _count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_line_validation_does_not_shuffle(spark, sample):
    assert _count_shuffles(check_numeric_range(spark, sample)) == 0


def test_history_queries_use_one_shuffle_for_all_runs(spark, sample):
    assert (
        _count_shuffles(
            build_timeline(
                INVENTORY_DIMENSION.versions(Sources.in_folder(spark, sample)),
                "inventory_id",
                ["title"],
            )
        )
        == 1
    )
    assert _count_shuffles(inventory_snapshot_diff(spark, sample)) == 1


def test_rental_deduplication_preserves_column_pruning(spark, sample):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(reports.customer_cohort_retention(spark, sample)),
    )
    assert read_schemas == [
        "rental_id:bigint,rental_date:timestamp_ntz,customer_id:bigint"
    ]


def test_top_films_applies_window_group_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(reports.top_films_by_month(spark, sample)),
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.daily_revenue_trend,
        reports.discs_on_loan_daily,
        reports.revenue_city_rating_cube,
    ],
)
def test_reports_do_not_force_broadcast_single_partition_or_cartesian_product(
    spark, sample, without_broadcasts, job
):
    assert not re.search(
        "Broadcast|SinglePartition|Cartesian", get_physical_plan(job(spark, sample))
    )
