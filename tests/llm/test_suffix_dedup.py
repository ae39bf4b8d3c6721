"""Tests for passage deduplication against a brute-force reference that tracks every sliding window."""

import random
from hashlib import sha256

import pytest

from starloom.llm.corpus import select_texts
from starloom.llm.jobs import suffix_array_dedup
from starloom.llm.passages import shard_passages
from starloom.llm.spill import SpillWorkspace
from starloom.llm.suffix_dedup import remove_repeated_passages
from starloom.operators.frames import aggregate
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    generate_text,
    read_sample_rows,
    texts_by_id,
)
from tests.support import collect_sorted


def _make_overlapping_texts():
    """Build document rows that share substrings of around the window length, many with a common footer."""
    rng = random.Random(1)
    footer = generate_text(rng, 30)
    texts = [generate_text(rng, 600, "de")]
    for i in range(90):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        substring = source[
            start : start + rng.choice([20, 45, 48, 49, 50, 51, 80, 3000])
        ]
        texts.append(
            generate_text(rng, 12)
            + substring
            + generate_text(rng, i % 4)
            + footer * (i % 3)
        )
    return make_document_rows([*texts, *EDGE_CASE_TEXTS, *texts[:3], *EDGE_CASE_TEXTS])


def _max_partition_fraction(passages_df):
    sizes = [
        size or 0
        for _, size in aggregate(
            passages_df, ["shard"], "sum(length(passage))"
        ).collect()
    ]
    return max(sizes) / sum(sizes)


def test_sample_deduplication_matches_brute_force(spark, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in remove_duplicate_spans(
            texts_by_id(read_sample_rows("documents")), 50
        )
    ]
    assert collect_sorted(suffix_array_dedup(spark, sample)) == expected


@pytest.mark.parametrize(
    ("window", "shard_bytes", "common"),
    [
        (50, 1 << 22, 1000),
        (50, 4000, 5),
        (50, 1000, 2),
        (8, 20_000, 16),
        (131, 9000, 1000),
    ],
    ids=["by first place", "by anchor", "by window", "short window", "long window"],
)
def test_all_sharding_strategies_match_brute_force(
    spark, tmp_path, window, shard_bytes, common
):
    rows = _make_overlapping_texts()
    workspace = SpillWorkspace(str(tmp_path), 4096, 512)
    result_df = remove_repeated_passages(
        documents(spark, rows), window, shard_bytes, workspace, common
    )
    assert collect_sorted(result_df) == remove_duplicate_spans(
        texts_by_id(rows), window
    )


def test_respects_document_boundaries_and_keeps_repeats_within_a_document(spark):
    passage = generate_text(random.Random(2), 40)[:90]
    rows = make_document_rows(
        [
            passage[:45],
            passage[45:],
            passage * 2,
            f"é{passage[:49]}",
            f"ü{passage[1:51]}!",
        ]
    )
    result_df = remove_repeated_passages(
        documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert [spans for _, spans in collect_sorted(result_df, "doc_id", "spans")] == [
        [],
        [],
        [],
        [],
        [(2, 52)],
    ]


def test_frequent_passage_does_not_skew_shards(spark):
    rng = random.Random(3)
    boilerplate = generate_text(rng, 60)
    other_texts = [generate_text(rng, 60) for _ in range(500)]
    texts = [
        *other_texts,
        *other_texts,
        *(
            f"{generate_text(rng, 8)} {boilerplate} {generate_text(rng, 8)}"
            for _ in range(500)
        ),
    ]
    passages_df = shard_passages(
        select_texts(documents(spark, make_document_rows(texts))),
        50,
        shard_bytes=20_000,
        common=50,
    )
    assert _max_partition_fraction(passages_df) < 0.06


def test_long_duplicate_texts_are_distributed_across_shards(spark):
    duplicates_df = documents(
        spark, make_document_rows([generate_text(random.Random(4), 100_000)] * 3)
    )
    assert (
        _max_partition_fraction(
            shard_passages(select_texts(duplicates_df), 50, shard_bytes=100_000)
        )
        < 0.15
    )


def test_rejects_min_bytes_outside_anchor_and_prefix_length_limits(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeated_passages(documents(spark, []), min_bytes=255)
