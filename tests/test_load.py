"""Tests for warehouse load rules and state after failures, using small hand-written sources."""

from collections import Counter
from copy import deepcopy
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from starloom.functions.times import BEGINNING_OF_TIME, DateRange
from starloom.maintenance.repairs import add_missing_days, add_missing_discs
from starloom.operators import skew
from starloom.operators.constraints import ConstraintViolation
from starloom.operators.watermarks import filter_changes_since
from starloom.plans import jobs, load
from starloom.plans.change_feed import apply_change_feed, build_change_feed
from starloom.plans.dimensions import (
    DIMENSIONS,
    INVENTORY_DIMENSION,
    UNIQUE_STAFF_DIMENSION,
)
from starloom.plans.facts import reset_facts
from starloom.plans.load import LoadOptions, full_load
from starloom.plans.staging import stage, get_watermark
from starloom.schema.core import (
    CORE_TABLES,
    DIM_INVENTORY,
    DIM_STAFF,
    FACT_PAYMENT,
    FACT_RENTAL,
    FACTS,
)
from starloom.schema.staging import INVENTORY, STAFF, STAGING_TABLES, WATERMARK_LOG
from starloom.settings import CALENDAR, LOAD_TIME
from starloom.sources.tables import Sources
from starloom.storage.warehouse import Warehouse
from tests.awkward_sources import SNAPSHOT_TIMES, generate_edge_case_tables
from tests.row_model import apply_changes
from tests.support import at, get_physical_plan, collect_sorted, make_sources

JANUARY = LoadOptions(calendar=DateRange(date(2020, 1, 1), date(2020, 1, 31)))
OLD, FIRST_RUN, CHANGED, SECOND_RUN = map(
    at, ["2019-01-01", "2020-03-01", "2020-03-15", "2020-04-01"]
)


def _make_film_row(film_id, title):
    return (
        film_id,
        title,
        None,
        None,
        1,
        3,
        Decimal("2.99"),
        None,
        Decimal("9.99"),
        None,
        OLD,
        None,
        "",
    )


def _make_payment_row(payment_id, rental_id, amount, day):
    return (payment_id, 1, 1, rental_id, Decimal(amount), at(day))


# Names and places are fictional.
FIRST_LOAD_TABLES = {
    "film": [_make_film_row(1, "A")],
    "inventory": [(1, 1, 1, OLD, None), (2, 1, 1, OLD, None)],
    "staff": [(1, "Ann", "Oak", 1, None, OLD)],
    "store": [(1, 1)],
    "address": [(1, "1 Test Lane", "North", 1)],
    "city": [(1, "Testville")],
    "rental": [
        (10, at("2020-01-05"), 1, 1, at("2020-01-07"), 1),
        (11, at("2020-01-06"), 2, 1, None, 1),
        (12, at("2020-01-30"), 2, 1, at("2020-02-02"), 1),
        (13, at("2019-12-31"), 2, 1, at("2020-01-02"), 1),
        (14, at("2020-01-08"), 9, 1, None, 1),
    ],
    "payment": [
        _make_payment_row(100, 10, "2.99", "2020-01-05"),
        _make_payment_row(101, 10, "1.00", "2020-01-07"),
        _make_payment_row(102, 12, "4.99", "2020-02-02"),
        _make_payment_row(103, 13, "0.99", "2020-01-02"),
        _make_payment_row(104, 14, "5.00", "2020-01-08"),
    ],
}
SECOND_LOAD_TABLES = FIRST_LOAD_TABLES | {
    "film": [_make_film_row(1, "A, renamed")],
    "inventory": [(1, 1, 1, CHANGED, None), (2, 1, 1, OLD, None)],
}


@pytest.fixture
def loaded(spark, warehouse):
    assert full_load(
        warehouse, make_sources(spark, **FIRST_LOAD_TABLES), FIRST_RUN, JANUARY
    )
    return warehouse


def _assert_second_load(warehouse):
    """Check the second load: disc 1 has surrogate keys 1 and 3, and only its new version has the updated title."""
    inventory_rows = collect_sorted(
        warehouse.read(DIM_INVENTORY),
        "inventory_pk",
        "inventory_id",
        "title",
        "is_active",
    )
    assert inventory_rows == [
        (1, 1, "A", False),
        (2, 2, "A", True),
        (3, 1, "A, renamed", True),
    ]
    assert collect_sorted(
        warehouse.read(FACT_PAYMENT),
        "payment_id",
        "amount",
        "payment_date_fk",
        "inventory_fk",
    ) == [
        (100, Decimal("2.99"), 20200105, 1),
        (100, Decimal("2.99"), 20200105, 3),
        (101, Decimal("1.00"), 20200107, 1),
        (101, Decimal("1.00"), 20200107, 3),
        (103, Decimal("0.99"), 20200102, 2),
    ]
    assert collect_sorted(
        warehouse.read(FACT_RENTAL).drop("rental_pk", "staff_fk")
    ) == [
        (10, 1, 20200105, 20200107, 2, Decimal("3.99")),
        (10, 3, 20200105, 20200107, 2, Decimal("3.99")),
        (11, 2, 20200106, None, 1, None),
        (12, 2, 20200130, None, 1, Decimal("4.99")),
    ]
    expected_watermarks = [
        (table.name, run_ts)
        for table in (INVENTORY, STAFF)
        for run_ts in (FIRST_RUN, SECOND_RUN)
    ]
    assert collect_sorted(warehouse.read(WATERMARK_LOG)) == expected_watermarks


def test_second_load_applies_changes_and_is_idempotent(spark, loaded):
    assert loaded.release().table_names == sorted(
        table.name for table in (*STAGING_TABLES, *CORE_TABLES)
    )
    assert full_load(loaded, make_sources(spark, **SECOND_LOAD_TABLES), SECOND_RUN)
    assert not full_load(loaded, make_sources(spark, **SECOND_LOAD_TABLES), SECOND_RUN)
    assert loaded.release().number == 2
    _assert_second_load(loaded)


def test_constraint_violation_publishes_nothing_and_retry_rereads_sources(
    spark, loaded
):
    invalid_cases = [
        ({"film": [_make_film_row(1, None)]}, r"staging.film: not_null\(title\)"),
        ({"address": [(1, "", "x" * 21, 1)]}, r"staging.address: width\(district\)"),
        (
            {"inventory": SECOND_LOAD_TABLES["inventory"] * 2},
            r"unique\(inventory_id, run_no\)",
        ),
        (
            {"staff": [(1, "Ann", "Elm", 1, None, CHANGED)]},
            r"core.dim_staff: unique\(staff_id\).*\[1\]",
        ),
        (
            {
                "payment": [
                    _make_payment_row(n, 10, "999.99", "2020-01-05") for n in range(101)
                ]
            },
            r"fact_rental: range\(amount\)",
        ),
        (
            {"rental": FIRST_LOAD_TABLES["rental"][:1] * 16384},
            r"core.fact_rental: range\(cnt\)",
        ),
    ]
    strict_options = LoadOptions(
        dimensions=(INVENTORY_DIMENSION, UNIQUE_STAFF_DIMENSION)
    )
    for tables, error_pattern in invalid_cases:
        with pytest.raises(ConstraintViolation, match=error_pattern):
            full_load(
                loaded,
                make_sources(spark, **SECOND_LOAD_TABLES | tables),
                SECOND_RUN,
                strict_options,
            )
        assert loaded.release().number == 1

    full_load(loaded, make_sources(spark, **SECOND_LOAD_TABLES), SECOND_RUN)
    _assert_second_load(loaded)


@pytest.mark.parametrize("failing_step", ["merge_staged", "rebuild_fact"])
def test_interrupted_load_resumes_without_rereading_sources(
    spark, loaded, monkeypatch, failing_step
):
    original_step = getattr(load, failing_step)

    def fail_for_one_table(draft, target, *args):
        if target in (INVENTORY_DIMENSION, FACT_PAYMENT):
            return original_step(draft, target, *args)
        raise ConnectionError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(load, failing_step, fail_for_one_table)
        full_load(loaded, make_sources(spark, **SECOND_LOAD_TABLES), SECOND_RUN)
    assert get_watermark(loaded.release(), INVENTORY) == FIRST_RUN
    assert loaded.read(DIM_INVENTORY).count() == 2

    reopened = Warehouse(spark, loaded.location)
    assert full_load(
        reopened,
        Sources(lambda name: pytest.fail(f"{name} was read again")),
        SECOND_RUN,
    )
    _assert_second_load(reopened)


@pytest.mark.parametrize("deleted", [None, CHANGED], ids=["live", "deleted"])
def test_repairs_keep_all_facts_and_late_arriving_disc_completes_inferred_member(
    spark, warehouse, deleted
):
    repair_options = replace(JANUARY, repairs=(add_missing_days, add_missing_discs))
    full_load(
        warehouse, make_sources(spark, **FIRST_LOAD_TABLES), FIRST_RUN, repair_options
    )
    assert [warehouse.read(fact).count() for fact in FACTS] == [5, 5]
    assert collect_sorted(
        warehouse.read(DIM_INVENTORY).filter("is_inferred"),
        "inventory_pk",
        "inventory_id",
    ) == [(3, 9)]

    updated_tables = FIRST_LOAD_TABLES | {
        "inventory": [(9, 1, 1, CHANGED, deleted), (20, 1, 1, CHANGED, None)]
    }
    full_load(warehouse, make_sources(spark, **updated_tables), SECOND_RUN)
    versions_df = warehouse.read(DIM_INVENTORY).filter("inventory_id > 2")
    assert collect_sorted(
        versions_df, "inventory_pk", "version_no", "title", "is_inferred", "is_active"
    ) == [
        (3, 1, "A", False, deleted is None),
        (4, 1, "A", False, True),
    ]
    assert collect_sorted(
        warehouse.read(FACT_PAYMENT).filter("payment_id = 104"),
        "amount",
        "inventory_fk",
    ) == [(5, 3)]
    feed_df = build_change_feed(warehouse.release(1), warehouse.release(2))
    assert collect_sorted(feed_df, "natural_id", "change") == [
        (9, "completed"),
        (20, "inserted"),
    ]


def test_applying_change_feed_reproduces_next_release_dimensions(
    spark, warehouse, awkward_dir
):
    feed_df = jobs.dimension_change_feed(spark, awkward_dir, warehouse.location)
    for dimension in DIMENSIONS:
        before_df, after_df = (
            warehouse.release(release_no).read(dimension.table) for release_no in (1, 2)
        )
        assert (
            collect_sorted(apply_change_feed(before_df, feed_df, dimension))
            == collect_sorted(after_df)
            != collect_sorted(before_df)
        )


def test_rebuild_facts_scans_each_table_for_hot_keys_once(
    loaded, without_broadcasts, monkeypatch
):
    scanned_dfs = []
    original_frequent_values = skew.frequent_values
    monkeypatch.setattr(
        skew,
        "frequent_values",
        lambda df, *args: scanned_dfs.append(df) or original_frequent_values(df, *args),
    )
    with loaded.draft() as draft:
        load.rebuild_facts(draft)
    assert sorted(df.columns[0] for df in scanned_dfs) == ["payment_id", "rental_id"]


def test_change_day_column_enables_partition_pruning(spark, tmp_path):
    inventory_rows = [
        (1, 1, 1, OLD, None),
        (2, 1, 1, OLD, CHANGED),
        (3, 1, 1, at("2020-03-01 00:01"), None),
    ]
    inventory_df = make_sources(spark, inventory=inventory_rows)["inventory"]
    dated_df = inventory_df.selectExpr(
        "*", "date(greatest(last_update, deleted)) AS day"
    )
    dated_df.write.partitionBy("day").parquet(str(tmp_path / "inventory.parquet"))
    changes_df = filter_changes_since(
        Sources.in_folder(spark, str(tmp_path), change_day="day")["inventory"],
        FIRST_RUN,
        "day",
    )
    assert collect_sorted(changes_df.drop("day")) == inventory_rows[1:]
    assert (
        "2020-03-01"
        in get_physical_plan(changes_df)
        .partition("PartitionFilters")[2]
        .partition("]")[0]
    )


def test_reset_facts_truncates_only_fact_tables(loaded):
    before = loaded.release()
    for _ in range(2):
        with loaded.draft() as draft:
            reset_facts(draft)
    after = loaded.release()

    assert after.number == before.number + 1
    assert [
        name for name in after.table_names if after.paths(name) != before.paths(name)
    ] == [f.name for f in FACTS]
    for fact in FACTS:
        assert (
            after.read(fact).isEmpty()
            and after.read(fact).dtypes == before.read(fact).dtypes
        )


def test_watermark_is_exclusive_and_future_dated_rows_are_restaged(spark, warehouse):
    timestamps = [
        (OLD, None),
        (FIRST_RUN, None),
        (CHANGED, None),
        (OLD, CHANGED),
        (OLD, OLD),
        (at("2030-01-01"), None),
    ]
    sources = make_sources(
        spark, inventory=[(key, 1, 1, *pair) for key, pair in enumerate(timestamps)]
    )
    staged_keys = []
    for run_ts in (FIRST_RUN, SECOND_RUN, at("2020-05-01")):
        with warehouse.draft() as draft:
            stage(draft, sources, run_ts, [INVENTORY])
            stage(draft, sources, run_ts, [STAFF, INVENTORY])
        staged_keys.append(
            [
                key
                for (key,) in collect_sorted(warehouse.read(INVENTORY), "inventory_id")
            ]
        )

    assert staged_keys == [[0, 1, 2, 3, 4, 5], [2, 3, 5], [5]]
    assert (
        collect_sorted(warehouse.read(WATERMARK_LOG), "table_name")
        == [(INVENTORY.name,)] * 3 + [(STAFF.name,)] * 3
    )


def test_catalog_sources_are_cast_to_declared_schema(spark, warehouse):
    sources = make_sources(spark, **FIRST_LOAD_TABLES)
    for name in FIRST_LOAD_TABLES:
        downcast_exprs = [
            f"CAST({c} AS SMALLINT) AS {c}" if c.endswith("_id") else c
            for c in reversed(sources[name].columns)
        ]
        sources[name].selectExpr(
            "'extra' AS note", *downcast_exprs
        ).createOrReplaceGlobalTempView(name)
    full_load(warehouse, Sources.in_catalog(spark, "global_temp"), FIRST_RUN, JANUARY)
    assert collect_sorted(warehouse.read(DIM_STAFF), "staff_id", "city_name") == [
        (1, "Testville")
    ]
    assert warehouse.read(FACT_PAYMENT).count() == 3


def _extract_changes(tables, name, run_ts, watermark, lookups):
    """Return a run's changes for the row model; ``lookups`` holds the film or store IDs that can be resolved."""
    snapshot = (
        tables[name]
        if run_ts == LOAD_TIME
        else [r[:-1] for r in tables[f"{name}_snapshots"] if r[-1] == run_ts]
    )
    rows = [
        (r[0], r[1], r[3], r[4]) if name == "inventory" else (r[0], r[3], r[5], r[4])
        for r in snapshot
    ]
    return [
        (*row, row[1] in lookups)
        for row in rows
        if max(row[2], row[3] or row[2]) > watermark
    ]


def _expected_fact_counts(tables, run_ts, inventory_counts, staff_counts):
    """Return the expected row count of each fact table, given the version counts per inventory and staff ID."""

    def is_visible(event_ts):
        return run_ts == LOAD_TIME or event_ts <= run_ts

    def is_in_scope(event_ts):
        return (
            is_visible(event_ts) and CALENDAR.first <= event_ts.date() <= CALENDAR.last
        )

    inventory_by_rental = {
        rental[0]: rental[2] for rental in tables["rental"] if is_visible(rental[1])
    }
    payments = {
        (p[0], p[5].date(), inventory_by_rental.get(p[3]), p[2])
        for p in tables["payment"]
        if is_in_scope(p[5])
    }
    rentals = {(r[0], r[1], r[2], r[5]) for r in tables["rental"] if is_in_scope(r[1])}
    return [
        sum(
            inventory_counts[inventory_id] * staff_counts[staff_id]
            for *_, inventory_id, staff_id in rows
        )
        for rows in (payments, rentals)
    ]


def test_rolled_back_runs_and_violating_keys_match_row_model(
    spark, warehouse, awkward_dir
):
    tables = generate_edge_case_tables()
    expected_violations = []
    valid_address_ids = {
        row[0] for row in tables["address"] if row[3] in dict(tables["city"])
    }
    lookups = {
        "inventory": {r[0] for r in tables["film"]},
        "staff": {s for s, a in tables["store"] if a in valid_address_ids},
    }
    published = {"inventory": [], "staff": []}
    watermark = BEGINNING_OF_TIME
    published_stats = ()
    expected_runs = []
    for run_no, run_ts in enumerate([*SNAPSHOT_TIMES, LOAD_TIME], 1):
        merged = deepcopy(published)
        for name, versions in merged.items():
            apply_changes(
                versions,
                _extract_changes(tables, name, run_ts, watermark, lookups[name]),
            )
        inventory_counts, staff_counts = (
            Counter(version.key for version in versions) for versions in merged.values()
        )
        conflict_count = sum(count > 1 for count in staff_counts.values())
        expected_violations += [
            ([str(staff_id)], count)
            for staff_id, count in staff_counts.items()
            if count > 1
        ]
        if not conflict_count:
            published, watermark = merged, run_ts
            published_stats = (
                run_ts,
                inventory_counts.total(),
                staff_counts.total(),
                *_expected_fact_counts(tables, run_ts, inventory_counts, staff_counts),
            )
        expected_runs.append(
            (run_no, run_ts, not conflict_count, conflict_count, *published_stats)
        )

    assert [row[2] for row in expected_runs] == [True, True, False, False]
    assert (
        collect_sorted(jobs.full_load_rollback(spark, awkward_dir, warehouse.location))
        == expected_runs
    )
    assert collect_sorted(warehouse.violations(), "key", "row_count") == sorted(
        expected_violations
    )


def test_rejected_load_reports_all_violating_keys_and_publishes_nothing(
    spark, warehouse, sample
):
    runs = jobs.full_load_rollback(spark, sample, warehouse.location).collect()
    violation_counts_df = (
        warehouse.violations()
        .filter("constraint = 'unique(staff_id)'")
        .distinct()
        .groupBy("draft")
        .count()
    )
    conflict_counts = sorted(
        (run.conflicting_staff,) for run in runs if not run.published
    )
    assert collect_sorted(
        violation_counts_df, "count"
    ) == conflict_counts and conflict_counts[-1] == (85,)
    assert (
        warehouse.release().number == 1 and warehouse.read(WATERMARK_LOG).count() == 2
    )
