"""Tests for shuffle sizes and shuffle partition counts in large jobs."""

import re
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from starloom.learning.anomalies import aggregate_employee_days
from starloom.operators.constraints import ConstraintViolation, enforce_keys
from starloom.operators.profile import find_key_conflicts
from starloom.operators.skew import SALT_COLUMN
from starloom.plans.calendar import days, with_date_attributes
from starloom.plans.facts import payment_facts, rental_facts, with_dimension_columns
from starloom.plans.load import refresh_core, set_up
from starloom.plans.point_in_time import join_payments_to_inventory
from starloom.plans.staging import stage
from starloom.schema.core import DIM_INVENTORY, FACT_PAYMENT, FACTS
from starloom.schema.spec import Field, Table, partition_by_date_key_month
from starloom.settings import CALENDAR, LOAD_TIME
from starloom.sources.tables import Sources
from starloom.storage.incremental import update_rows
from tests.support import (
    at,
    to_local_path,
    get_physical_plan,
    collect_sorted,
    make_sources,
)

_TIMESTAMP_EXPR = (
    "timestamp_ntz '2020-01-01 12:00:00' + make_dt_interval(CAST(id % 300 AS INT))"
)


@pytest.fixture
def events(spark, without_broadcasts, monkeypatch) -> Sources:
    """Create 2,000 rentals of 500 discs with two payments per rental, targeting 300 rows per task."""
    monkeypatch.setattr("starloom.operators.skew.ROWS_PER_TASK", 300)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 4)
    shared_id_exprs = "id % 7 AS customer_id", "id % 50 AS staff_id"
    rental_df = spark.range(2000).selectExpr(
        "id AS rental_id",
        "id % 500 AS inventory_id",
        f"{_TIMESTAMP_EXPR} AS rental_date",
        f"{_TIMESTAMP_EXPR} AS return_date",
        *shared_id_exprs,
    )
    payment_df = spark.range(4000).selectExpr(
        "id AS payment_id",
        "id div 2 AS rental_id",
        "100.50 AS amount",
        f"{_TIMESTAMP_EXPR} AS payment_date",
        *shared_id_exprs,
    )
    return make_sources(spark).replacing(rental=rental_df, payment=payment_df)


def _make_versions(spark, prefix, num_ids):
    """Create two overlapping versions of each ID; the second takes precedence."""
    return spark.range(2 * num_ids).selectExpr(
        f"id AS {prefix}_pk",
        f"id div 2 AS {prefix}_id",
        "id % 2 + 1 AS version_no",
        "timestamp_ntz '1900-01-01' AS effective_date_from",
        "timestamp_ntz '2100-01-01' AS effective_date_to",
    )


def _make_dimensions(spark):
    return (
        with_date_attributes(days(spark, CALENDAR)),
        _make_versions(spark, "inventory", 500),
        _make_versions(spark, "staff", 50),
    )


def _get_shuffle_task_counts(df, key):
    """Return the number of tasks after each shuffle on ``key``."""
    return list(
        map(
            int,
            re.findall(
                rf"Exchange hashpartitioning\({key}#\w+, (\d+)\)", get_physical_plan(df)
            ),
        )
    )


def _measure_shuffle_bytes(spark, action):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    action()
    return sum(
        file.stat().st_size
        for file in list_shuffle_files() - existing_files
        if file.exists()
    )


def test_payment_rental_join_bounds_task_size(spark, events):
    joined_df = join_payments_to_inventory(
        events["payment"],
        events["rental"],
        _make_versions(spark, "inventory", 500),
        ["version_no"],
    )
    assert _get_shuffle_task_counts(joined_df, "rental_id") == [20, 20, 20]
    assert collect_sorted(joined_df, "payment_id", "inventory_id", "version_no") == [
        (n, n // 2 % 500, 2) for n in range(4000)
    ]


@pytest.mark.parametrize(
    ("words", "most_bytes"),
    [(1 << 19, 60_000), (1, 2_000_000)],
    ids=["sparse", "saturated"],
)
def test_update_shuffles_only_prefiltered_rows(
    spark, warehouse, without_broadcasts, monkeypatch, words, most_bytes
):
    monkeypatch.setattr("starloom.storage.incremental.FILTER_WORDS", words)
    fields = [Field("id", "bigint"), Field("day", "int"), Field("value", "int")]
    table = Table(
        "core.values", fields, partitions=[partition_by_date_key_month("day")]
    )
    warehouse.replace(
        table,
        spark.range(50_000).selectExpr(
            "id", "20200101 + id % 6 * 100 AS day", "0 AS value"
        ),
    )
    changes_df = spark.range(60).selectExpr(
        "CAST(id AS INT) AS id", "20200101 + id % 6 * 100 AS day", "1 AS value"
    )
    with warehouse.draft() as draft:
        assert (
            _measure_shuffle_bytes(
                spark, lambda: update_rows(draft, table, changes_df, ["id"])
            )
            < most_bytes
        )
    assert collect_sorted(warehouse.read(table), "id", "value") == [
        (n, int(n < 60)) for n in range(50_000)
    ]


def test_foreign_key_check_is_exact_without_shuffling_one_row_per_key(
    spark, without_broadcasts
):
    parent = Table("core.parent", [Field("id", "bigint")], primary_key="id")
    child = Table("core.child", [Field("id", "bigint")], foreign_keys={"id": parent})
    keys_df = spark.range(-100_000, 100_000)
    assert (
        _measure_shuffle_bytes(
            spark, lambda: enforce_keys(keys_df, child, lambda _: keys_df)
        )
        < 200_000
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_keys(keys_df, child, lambda _: keys_df.filter("id NOT IN (-1, 63, 64)"))
    assert exc_info.value.examples == {"foreign_key(id)": [-1, 63, 64]}


def test_inventory_join_is_salted_when_payments_are_skewed_by_rental(spark, events):
    payment_df = events["payment"].selectExpr(
        "* EXCEPT (rental_id)", "if(payment_id < 3000, 7, rental_id) AS rental_id"
    )
    fact_df = payment_facts(
        events.replacing(payment=payment_df), *_make_dimensions(spark)
    )
    assert not _get_shuffle_task_counts(fact_df, "inventory_id") and re.search(
        rf"inventory_id#\w+, {SALT_COLUMN}", get_physical_plan(fact_df)
    )
    assert collect_sorted(fact_df, "payment_id", "amount") == [
        (n // 4, 100.5) for n in range(16_000)
    ]


def test_payment_fact_aggregation_bounds_task_size(spark, events):
    fact_df = payment_facts(events, *_make_dimensions(spark))
    assert [
        _get_shuffle_task_counts(fact_df, key)
        for key in ("rental_id", "inventory_id", "staff_id")
    ] == [[20, 20]] * 3
    assert collect_sorted(fact_df, "payment_id", "amount") == [
        (n // 4, 100.5) for n in range(16_000)
    ]


def test_stored_keys_compress_close_to_their_significant_bytes(spark, warehouse):
    keys_df = spark.range(200_000, numPartitions=1).selectExpr(
        f"pmod(xxhash64(id), {1 << 24}) AS id"
    )
    stored_df = warehouse.replace(Table("core.keys", [Field("id", "bigint")]), keys_df)
    assert (
        sum(to_local_path(file).stat().st_size for file in stored_df.inputFiles())
        < 1.5 * 3 * 200_000
    )


def test_key_conflict_check_scales_task_count_with_row_count(spark, events):
    for row_count in (6000, 12_000):
        conflicts_df = find_key_conflicts(
            spark.range(row_count).selectExpr(
                "greatest(id, 2) AS key", "id % 2 AS value"
            ),
            "key",
        )
        assert _get_shuffle_task_counts(conflicts_df, "key") == [row_count // 300]
        assert collect_sorted(conflicts_df) == [(2, 3, 2)]


def test_rental_fact_aggregation_bounds_task_size(spark, events):
    fact_df = rental_facts(events, *_make_dimensions(spark))
    assert [
        _get_shuffle_task_counts(fact_df, key)
        for key in ("rental_id", "inventory_id", "staff_id")
    ] == [[20, 20]] * 3
    assert collect_sorted(fact_df, "rental_id", "cnt", "amount") == [
        (n // 4, 2, 201) for n in range(8000)
    ]


def test_core_refresh_sizes_tasks_from_staged_row_count(spark, warehouse, events):
    last_update = at("2019-01-01")
    price = Decimal("1.00")
    sources = make_sources(
        spark,
        film=[
            (
                1,
                "A film",
                None,
                None,
                1,
                3,
                price,
                None,
                price,
                None,
                last_update,
                None,
                "film",
            )
        ],
        inventory=[
            (inventory_id, 1, 1, last_update, None) for inventory_id in range(500)
        ],
        staff=[
            (staff_id, "First", "Last", 1, None, last_update) for staff_id in range(50)
        ],
        store=[(1, 1)],
        address=[(1, "A street", "A district", 1)],
        city=[(1, "A city")],
    )
    with warehouse.draft() as draft:
        set_up(draft)
        stage(
            draft,
            sources.replacing(rental=events["rental"], payment=events["payment"]),
            LOAD_TIME,
        )
        refresh_core(draft)
    fact_dfs = [warehouse.read(table) for table in FACTS]
    assert [df.count() for df in fact_dfs] == [4000, 2000]
    assert all(12 < len(df.inputFiles()) <= 20 for df in fact_dfs)


def test_fact_dimension_join_bounds_task_size(spark, events):
    tables = {
        FACT_PAYMENT.name: spark.range(6000).selectExpr(
            "id", "id % 1000 AS inventory_fk"
        ),
        DIM_INVENTORY.name: _make_versions(spark, "inventory", 500),
    }
    release = SimpleNamespace(read=lambda table: tables[table.name])
    enriched_df = with_dimension_columns(release, FACT_PAYMENT, ["inventory_id"])
    assert _get_shuffle_task_counts(enriched_df, "inventory_fk") == [20, 20]
    assert collect_sorted(enriched_df, "id", "inventory_id") == [
        (n, n % 1000 // 2) for n in range(6000)
    ]


def test_payment_duplicate_and_correction_detection_bounds_task_size(events):
    employee_days_df = aggregate_employee_days(events["payment"])
    assert _get_shuffle_task_counts(employee_days_df, "payment_id") == [14, 14]
    assert collect_sorted(
        employee_days_df.selectExpr("sum(payments)", "sum(corrections)")
    ) == [(4000, 0)]
