"""Tests for streaming jobs with out-of-order data, duplicates across batches, replays and crashes."""

from dataclasses import replace
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from starloom.operators.scd2 import VALIDITY_COLUMNS, format_validity_bounds
from starloom.schema.core import DIM_INVENTORY
from starloom.settings import CALENDAR
from starloom.sources.snapshots import with_run_no
from starloom.sources.tables import Sources
from starloom.storage.incremental import read_near
from starloom.streaming import checkouts, jobs, payments, rentals, runner, sql
from starloom.streaming.runner import apply_batch, start_streaming_query, read_stream
from starloom.streaming.snapshots import merge_disc_snapshots
from tests.awkward_sources import SNAPSHOT_TIMES
from tests.support import (
    assert_matches_sql,
    at,
    get_physical_plan,
    collect_sorted,
    count_rows_written,
    make_sources,
)


def _split_round_robin(df):
    """Split rows round-robin into three batches so that adjacent duplicates land in different batches."""
    return [
        df.filter(f"monotonically_increasing_id() % 3 = {batch_index}")
        for batch_index in range(3)
    ]


def _apply_batches(warehouse, step, *batches):
    for batch_df in batches:
        apply_batch(warehouse, "test", step, batch_df, warehouse.release().number)


@pytest.mark.parametrize(
    ("source", "step", "table", "expected"),
    [
        (
            "payment",
            payments.add_daily_takings,
            payments.DAILY_STAFF_REVENUE,
            sql.DAILY_STAFF_REVENUE_SQL,
        ),
        (
            "rental",
            rentals.update_disc_status,
            rentals.DISC_STATUS,
            sql.DISC_STATUS_SQL,
        ),
        ("rental", rentals.update_visits, rentals.VISITS, sql.CUSTOMER_VISITS_SQL),
    ],
    ids=["takings", "status", "visits"],
)
def test_results_are_independent_of_arrival_order_and_compaction(
    spark, warehouse, awkward_dir, source, step, table, expected
):
    batches = _split_round_robin(Sources.in_folder(spark, awkward_dir)[source])
    _apply_batches(
        warehouse, partial(step, table=replace(table, fold_after=2)), *batches
    )
    warehouse.release().create_views()
    assert_matches_sql(
        spark.table(table.table.name.replace(".", "_")), expected, awkward_dir
    )
    with warehouse.draft() as draft:
        table.fold(draft)
    assert_matches_sql(
        warehouse.read(table.folded).select(table.table.columns), expected, awkward_dir
    )


def test_streams_directory_in_place_and_reads_only_new_files_on_rerun(
    spark, warehouse, awkward_dir, tmp_path
):
    *initial_batches, last_batch = _split_round_robin(
        Sources.in_folder(spark, awkward_dir)["payment"]
    )
    release_numbers = []
    for batches in (initial_batches, [last_batch], []):
        for batch_df in batches:
            batch_df.coalesce(1).write.mode("append").parquet(
                str(tmp_path / "payment.parquet")
            )
        staged_df = jobs.stream_stage_payment(
            spark, str(tmp_path), warehouse.location, batch_bytes=1
        )
        release_numbers.append(warehouse.release().number)
    assert release_numbers == [2, 3, 3]
    assert_matches_sql(staged_df, sql.DISTINCT_PAYMENTS_SQL, awkward_dir)
    source_log = (
        tmp_path / "warehouse/_streams/staged_payments/sources/0/0"
    ).read_text()
    assert str(tmp_path / "payment.parquet") in source_log


def test_checkout_matches_rentals_and_payments_in_either_arrival_order(
    spark, warehouse, awkward_dir
):
    sources = Sources.in_folder(spark, awkward_dir)
    batches = map(
        checkouts.checkout_events,
        _split_round_robin(sources["rental"]),
        _split_round_robin(sources["payment"]),
    )
    table = replace(checkouts.CHECKOUTS, fold_after=2)
    _apply_batches(
        warehouse, partial(checkouts.match_checkouts, checkouts=table), *batches
    )
    assert_matches_sql(
        checkouts.CHECKOUTS.read(warehouse.release()), sql.CHECKOUTS_SQL, awkward_dir
    )


@pytest.mark.parametrize(
    ("step", "source", "written"),
    [
        (payments.stage_new_payments, "payment", 1),
        (payments.add_daily_takings, "payment", 1),
        (rentals.update_disc_status, "rental", 1),
        (rentals.update_visits, "rental", 2),
        (checkouts.match_checkouts, "both", 3),
    ],
    ids=["staging", "takings", "status", "visits", "checkouts"],
)
def test_late_row_is_appended_without_rewriting_existing_files(
    spark, warehouse, sample, step, source, written
):
    def get_events(sources):
        return (
            checkouts.checkout_events(sources["rental"], sources["payment"])
            if source == "both"
            else sources[source]
        )

    time = at("2025-03-01 12:00")
    late_sources = make_sources(
        spark,
        rental=[(10**6, time, 1, 1, None, 1)],
        payment=[(10**6, 1, 1, 10**6, Decimal(4), time)],
    )
    _apply_batches(
        warehouse,
        step,
        get_events(Sources.in_folder(spark, sample)),
        get_events(late_sources),
    )
    assert count_rows_written(warehouse.release(1), warehouse.release(2)) == written


def test_payment_batch_prunes_rental_lookup_by_key_range(spark, warehouse, sample):
    sources = Sources.in_folder(spark, sample)
    failing_sources = Sources(lambda name: pytest.fail(f"{name} was read again"))
    batch_df = sources["payment"].filter("rental_id BETWEEN 10 AND 20")
    for lookups in (sources, failing_sources):
        _apply_batches(
            warehouse,
            partial(payments.append_payment_facts, sources=lookups, calendar=CALENDAR),
            batch_df,
        )

    pruned_df = read_near(warehouse.release(), payments.RENTAL_FILM_LOOKUP, batch_df)
    assert len(warehouse.read(payments.RENTAL_FILM_LOOKUP).inputFiles()) >= 8
    assert (
        sum(payments.RENTAL_FILM_LOOKUP.name in file for file in pruned_df.inputFiles())
        == 1
    )
    assert "LessThanOrEqual(rental_id,20)" in get_physical_plan(pruned_df)


def test_rerun_picks_up_new_rentals_inventory_and_staff(spark, warehouse, tmp_path):
    time = at("2025-03-01 12:00")
    for key in (1, 5000):
        new_rows_by_table = {
            "inventory": [(key, key + 1, 1, time, None)],
            "staff": [(key, "first", "last", key + 2, None, time)],
            "rental": [(key, time, key, 1, None, key)],
            "payment": [
                (key, 1, key, key, Decimal(4), time),
                (key + 1, 1, key, 1, Decimal(4), time),
            ],
        }
        sources = make_sources(spark, **new_rows_by_table)
        for name in new_rows_by_table:
            sources[name].write.mode("append").parquet(
                str(tmp_path / f"{name}.parquet")
            )
        fact_df = jobs.stream_fact_payment(spark, str(tmp_path), warehouse.location)
    actual = collect_sorted(fact_df, "payment_id", "film_id", "store_id", "status")
    assert actual == [
        (1, 2, 3, "ok"),
        (2, 2, 3, "ok"),
        (5000, 5001, 5002, "ok"),
        (5001, 2, 5002, "ok"),
    ]


def test_checkout_is_matched_across_month_boundary(spark, warehouse):
    def make_events(**tables):
        sources = make_sources(spark, **tables)
        return checkouts.checkout_events(sources["rental"], sources["payment"])

    _apply_batches(
        warehouse,
        checkouts.match_checkouts,
        make_events(payment=[(1, 1, 1, 7, Decimal(2), at("2025-02-01 00:30"))]),
        make_events(rental=[(7, at("2025-01-31 23:30"), 1, 1, None, 1)]),
        make_events(payment=[(2, 1, 1, 7, Decimal(3), at("2025-02-01 00:10"))]),
        make_events(rental=[(8, at("2025-01-10"), 1, 1, None, 1)]),
        make_events(),
    )
    actual = collect_sorted(
        checkouts.CHECKOUTS.read(warehouse.release()),
        "rental_id",
        "payments",
        "amount",
        "unpaid",
    )
    assert actual == [(7, 2, 5, False), (8, 0, 0, True)]


@pytest.mark.parametrize("fold_after", [1, 100])
def test_late_rental_merges_visits_across_month_boundary(spark, warehouse, fold_after):
    times = [
        at("2025-01-31 23:40"),
        at("2025-02-01 00:40"),
        at("2025-02-01 00:10"),
        at("2025-02-01 01:10:00.000001"),
    ]
    batches = [
        make_sources(spark, rental=[(rental_id, time, 1, 5, None, 1)])["rental"]
        for rental_id, time in enumerate(times)
    ]
    table = replace(rentals.VISITS, fold_after=fold_after)
    _apply_batches(
        warehouse, partial(rentals.update_visits, table=table), *batches, batches[2]
    )
    visits = collect_sorted(table.read(warehouse.release()))
    assert visits == [(5, times[0], times[1], 3), (5, times[3], times[3], 1)]


def test_merges_split_combined_and_replayed_snapshots(spark, warehouse, awkward_dir):
    sources = Sources.in_folder(spark, awkward_dir)
    snapshots_df = with_run_no(sources["inventory_snapshots"], SNAPSHOT_TIMES)
    first_filter = "run_no = 1 AND inventory_id < 70"
    last_filter = "run_no = 3"
    batches = [
        snapshots_df.filter(predicate).drop("run_no")
        for predicate in (
            first_filter,
            f"NOT ({first_filter}) AND NOT {last_filter}",
            last_filter,
        )
    ]
    _apply_batches(
        warehouse, partial(merge_disc_snapshots, lookups=sources), *batches, batches[1]
    )

    versions_df = format_validity_bounds(warehouse.read(DIM_INVENTORY))
    actual_df = versions_df.select(
        "inventory_pk",
        "inventory_id",
        "version_no",
        "film_id",
        "title",
        *VALIDITY_COLUMNS,
    )
    assert_matches_sql(actual_df, sql.SNAPSHOT_HISTORY_SQL, awkward_dir)


def test_rejects_out_of_order_snapshot(spark, warehouse):
    step = partial(merge_disc_snapshots, lookups=make_sources(spark))
    batches = [
        make_sources(spark, inventory_snapshots=[(1, 1, 1, t, None, t)])
        for t in SNAPSHOT_TIMES[1::-1]
    ]
    with pytest.raises(ValueError, match="older than"):
        _apply_batches(
            warehouse, step, *(batch["inventory_snapshots"] for batch in batches)
        )


@pytest.mark.parametrize(
    "published_first", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_applied_exactly_once_after_crash(
    spark, warehouse, tmp_path, monkeypatch, published_first
):
    landing_dir = str(tmp_path / "landing")
    make_sources(spark, payment=[(1, 1, 1, 1, Decimal(4), at("2025-01-01"))])[
        "payment"
    ].write.parquet(landing_dir)
    stream_df = read_stream(spark, "payment", landing_dir)

    def simulate_crash(*args):
        if published_first:
            apply_batch(*args)
        raise ConnectionError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the cluster"
    ):
        patch.setattr(runner, "apply_batch", simulate_crash)
        start_streaming_query(
            stream_df, warehouse, "takings", payments.add_daily_takings
        ).awaitTermination()

    resumed_query = start_streaming_query(
        stream_df,
        warehouse,
        "takings",
        payments.add_daily_takings,
        every="100 milliseconds",
    )
    resumed_query.processAllAvailable()
    resumed_query.stop()
    assert collect_sorted(
        payments.DAILY_STAFF_REVENUE.read(warehouse.release()), "payments", "revenue"
    ) == [(1, 4)]


def test_batch_steps_run_with_adaptive_execution(spark, warehouse, awkward_dir):
    plans = []
    stream_df = runner.read_table_stream(spark, awkward_dir, "payment")
    start_streaming_query(
        stream_df,
        warehouse,
        "test",
        lambda _, batch_df: plans.append(get_physical_plan(batch_df.distinct())),
    ).awaitTermination()
    assert len(plans) == 1 and "AdaptiveSparkPlan" in plans[0]
