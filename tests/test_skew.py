"""Test that operators match native Spark results and distribute a hot key (a third of the rows) across tasks."""

import re

import pytest

from starloom.operators.frames import aggregate
from starloom.operators.keys import assign_new_surrogate_keys, with_sequential_key
from starloom.operators.ordered import LAST, MAX, SUM, with_running_aggregate, with_rank
from starloom.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    cluster_by_key,
    frequent_values,
    lookup_join,
)
from starloom.storage.scratch import materialize
from tests.support import get_physical_plan, collect_sorted, settings

ROW_COUNT = 12_000


@pytest.fixture
def spread(spark, without_broadcasts):
    """Keep 24 partitions after every shuffle so that partition sizes reveal any skew."""
    overrides = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def skewed(spark):
    """Create a DataFrame where key 0 has a third of the rows (half sharing one timestamp) and key -1 has a sixth."""
    return spark.range(0, ROW_COUNT, numPartitions=12).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN -1 ELSE id % 500 END AS key",
        "TIMESTAMP_NTZ '2025-03-09 02:30:00' + make_dt_interval(0, 0, 0, id % 2 * hash(id) % 1000 / 7) AS time",
        "CAST(hash(id, 1) % 100 AS BIGINT) AS value",
    )


def _max_partition_fraction(df):
    # Hashing every column keeps Spark from pruning the step under test.
    sizes = [
        size
        for _, size, _ in aggregate(
            df, ["spark_partition_id()"], "count(*)", "max(hash(*))"
        ).collect()
    ]
    return max(sizes) / sum(sizes)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 300_000, numPartitions=5).selectExpr(
        "if(id % 90 = 0, -1, if(id % 250 = 1, -2, id)) AS key"
    )
    ((name, value, estimate, total),) = frequent_values(
        df, {"key": "key"}, 0.0075
    ).collect()
    assert (name, value, total) == ("key", -1, 300_000)
    assert estimate == pytest.approx(300_000 / 90, abs=300)


def test_splits_mildly_skewed_key_at_high_partition_count(spark):
    df = spark.range(0, 6_000_000, numPartitions=6).selectExpr(
        "if(id % 4000 = 0, -1, id) AS key"
    )
    overrides = {
        "spark.sql.shuffle.partitions": "20000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        (num_splits,) = HotKeys.find(df, ["key"]).pieces.values()
        assert num_splits >= 5 and cluster_by_key(df, "key") is df


def test_finds_no_hot_keys_in_uniform_or_empty_data(spark):
    assert not HotKeys.find(
        spark.range(ROW_COUNT).selectExpr("id % 500 AS key"), ["key"]
    )
    assert not HotKeys.find(spark.range(ROW_COUNT).filter("id < 0"), ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, spread, skewed, how):
    lookup_df = spark.range(600).selectExpr("id % 300 AS key", "id AS found")
    joined_df = lookup_join(skewed, lookup_df, "key", how)
    assert SALT_COLUMN in get_physical_plan(joined_df)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["different rows", "exact copies"]
)
def test_salted_join_distributes_hot_key(spark, spread, skewed, columns):
    df = skewed.select(columns)
    lookup_df = spark.range(500).selectExpr("id AS key", "id AS found")
    assert _max_partition_fraction(df.join(lookup_df, "key", "left")) > 0.33
    assert _max_partition_fraction(lookup_join(df, lookup_df, "key", "left")) < 0.15


def test_small_lookup_is_broadcast_without_salting(spark, skewed):
    plan = get_physical_plan(
        lookup_join(skewed, spark.range(500).selectExpr("id AS key"), "key")
    )
    assert "BroadcastHashJoin" in plan and SALT_COLUMN not in plan


def test_salted_join_matches_keys_of_different_types(spark, spread, skewed):
    lookup_df = spark.range(500).selectExpr("CAST(id AS INT) AS key")
    assert (
        lookup_join(skewed, lookup_df, "key").count()
        == skewed.join(lookup_df, "key").count()
    )


def test_cluster_by_key_repartitions_only_on_unskewed_keys(spread, skewed):
    materialized_df = materialize(skewed)

    def get_shuffle_columns(key):
        (columns,) = re.findall(
            r"hashpartitioning\((.*?)\)",
            get_physical_plan(cluster_by_key(materialized_df, key).distinct()),
        )
        return set(re.findall(r"(\w+)#", columns))

    assert get_shuffle_columns("id") == {"id"}
    assert get_shuffle_columns("key") == set(skewed.columns)


@pytest.mark.parametrize(
    ("fold", "function"), [(SUM, "sum"), (MAX, "max"), (LAST, "last")]
)
def test_running_aggregate_matches_native_window_and_distributes_hot_key(
    spread, skewed, fold, function
):
    window_clause = "OVER (PARTITION BY key ORDER BY time, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    result_df = with_running_aggregate(
        skewed, "before", fold, "value", ["key"], ["time", "id"]
    )
    assert collect_sorted(result_df) == collect_sorted(
        skewed.selectExpr("*", f"{function}(value) {window_clause}")
    )
    assert _max_partition_fraction(result_df) < 0.15


def test_rank_matches_native_window_for_hot_keys(spread, skewed):
    expected_df = skewed.selectExpr("*", "rank() OVER (PARTITION BY key ORDER BY time)")
    assert collect_sorted(with_rank(skewed, "rank", ["key"], "time")) == collect_sorted(
        expected_df
    )


def test_sequential_keys_are_contiguous_ordered_and_generated_in_parallel(
    spread, skewed
):
    numbered_df = with_sequential_key(
        skewed.repartition(7), "serial", ["key", "id"], after=2**40
    )
    expected = [
        (2**40 + position, *row)
        for position, row in enumerate(collect_sorted(skewed, "key", "id"), 1)
    ]
    assert collect_sorted(numbered_df, "serial", "key", "id") == expected
    assert len(numbered_df.inputFiles()) == 24


def test_assigns_surrogate_keys_only_to_new_natural_keys(spark):
    existing_df = spark.sql(
        "SELECT * FROM VALUES (5L, 1L), (3L, 2L) AS known(id, serial)"
    )
    incoming_df = spark.sql("SELECT explode(array(9L, 3L, 4L, 9L, 5L)) AS id")
    assert collect_sorted(
        assign_new_surrogate_keys(existing_df, incoming_df, "id", "serial")
    ) == [(3, 4), (4, 9)]
    assert assign_new_surrogate_keys(existing_df, existing_df, "id", "serial").isEmpty()
