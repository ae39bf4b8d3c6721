"""Tests for exact deduplication and its Misra-Gries summary."""

import random
import re
from collections import Counter

import pytest

from starloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from starloom.llm.sql import EXACT_DUPLICATES_SQL
from starloom.operators.frames import aggregate
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    write_corpus,
)
from tests.support import (
    assert_matches_sql,
    make_df,
    get_physical_plan,
    collect_sorted,
    settings,
)


def _make_skewed_rows():
    variants = ["a b c", "abc", "a\tb\nc", " abc "]
    return make_document_rows(
        [variants[n % 4] if n % 3 == 0 else f"text {n % 1100}" for n in range(3000)]
        + EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("block_rows", [10, 700, 1 << 20])
def test_misra_gries_respects_size_and_error_bounds(spark, block_rows):
    rng, counters = random.Random(1), 9
    values = [int(rng.paretovariate(0.6)) for _ in range(5000)]
    df = make_df(spark, "item bigint", [(value,) for value in values])
    summary = dict(misra_gries(df, "item", counters, len(values), block_rows).collect())
    assert 0 < len(summary) <= counters
    for value, count in Counter(values).items():
        assert count - len(values) / (counters + 1) <= summary.get(value, 0) <= count


@pytest.mark.parametrize("counters", [1, 4, 5000])
def test_result_is_independent_of_heavy_hitter_threshold(spark, tmp_path, counters):
    rows = _make_skewed_rows()
    result_df = find_exact_duplicates(documents(spark, rows), counters)
    assert_matches_sql(result_df, EXACT_DUPLICATES_SQL, write_corpus(tmp_path, rows))


def test_keeps_longest_text_then_lowest_id_and_ignores_only_ascii_whitespace(spark):
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate(["ab", "a b", "ab\n", "a\u00a0b", "AB", None, "  "])
    ]
    assert [
        row[0]
        for row in collect_sorted(drop_exact_duplicates(documents(spark, rows * 2)))
    ] == [1, 3, 4, 6]


def test_deduplicates_hot_key_without_partition_skew_or_python_udfs(spark):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        docs_df = documents(spark, _make_skewed_rows()).repartition(8)
        result_df = find_exact_duplicates(docs_df)
        partition_sizes = [
            row[1]
            for row in aggregate(
                result_df, ["spark_partition_id()"], "count(*)", "max(hash(*))"
            ).collect()
        ]
        assert max(partition_sizes) < 0.2 * sum(partition_sizes)
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
        assert collect_sorted(
            drop_exact_duplicates(docs_df), "doc_id"
        ) == collect_sorted(result_df.where("kept"), "doc_id")
