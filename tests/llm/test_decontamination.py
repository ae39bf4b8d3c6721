"""Tests for the FM-index and benchmark overlap, compared with a brute-force sliding-window search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.arrays import concat_ranges
from starloom.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from starloom.llm.fm_index import FmIndex
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    generate_text,
)
from tests.support import make_df, collect_sorted


def _make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 5), max_size=90),
    st.integers(1, 3),
    st.integers(1, 20),
    st.data(),
)
def test_fm_index_locates_all_occurrences(symbols, copies, sample_rate, data):
    text = [*(np.unique(symbols, return_inverse=True)[1] + 1).tolist() * copies, 0]
    pattern = data.draw(
        st.lists(st.integers(-1, max(text)).filter(bool), min_size=1, max_size=4)
    )
    index = FmIndex(np.array(text, np.int32), sample_rate)
    size = np.array([len(pattern)])
    positions = index.locate(
        concat_ranges(*index.search(np.array(pattern), size, size))
    )
    assert sorted(positions) == [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"),
    [(1 << 22, 1 << 24), (300, 700)],
    ids=["whole", "in parts"],
)
def test_overlap_matches_brute_force_for_quoted_overlapping_and_edge_case_items(
    spark, shard_bytes, block_bytes
):
    rng = random.Random(1)
    passages = [generate_text(rng, size, "de") for size in (5, 12, 13, 14, 40, 60)]
    items = [*enumerate(passages, 8), (9, "ONE"), (100, passages[4])]
    items += [(None, "ab ab"), (1, None), (2, "?!"), (3, "漢字漢字")]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(80):
        quotes = [
            rng.choice(passages).split()[rng.choice([0, 0, 1, 9]) :][
                : rng.choice([12, 13, 30])
            ]
            for _ in "ab"
        ]
        texts.append(
            f"{', '.join(quotes[0])} {generate_text(rng, rng.choice([0, 0, 1, 300]))}\n{' '.join(quotes[1])}"
        )
    rows, expected = make_document_rows(texts), []
    for doc_id, text, *_ in rows:
        word_count, spans, matched_ids = find_benchmark_hits(text, items, 13)
        hit_count = sum(end - start for start, end, _, _ in spans)
        expected.append(
            (
                doc_id,
                word_count,
                hit_count,
                0 < hit_count and 20 * hit_count >= word_count,
                matched_ids,
                spans,
            )
        )

    overlap_df = compute_benchmark_overlap(
        documents(spark, rows),
        _make_benchmark_df(spark, items * 2),
        13,
        5,
        shard_bytes,
        block_bytes,
    )
    assert collect_sorted(overlap_df) == expected


def test_contamination_threshold_is_five_percent_and_ngrams_do_not_span_documents(
    spark,
):
    rows = make_document_rows(
        ["red fox" + " w" * 38, "red fox" + " w" * 39, "w red", "fox w"]
    )
    docs_df = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    assert (
        collect_sorted(
            drop_contaminated(docs_df, _make_benchmark_df(spark, [(1, "Red fox")]))
        )
        == rows[1:]
    )
    assert (
        collect_sorted(drop_contaminated(docs_df, _make_benchmark_df(spark, [])))
        == rows
    )
