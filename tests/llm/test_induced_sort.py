"""Tests for external induced sorting, compared with a brute-force suffix sort."""

import os
import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.induced_sort import iter_suffixes_descending
from starloom.llm.spill import SpillQueue, SpillBuffer, SpillWorkspace
from tests.llm.samples import generate_text

_BYTE_CHUNKS = st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=9).map(
    bytes
) | st.binary(max_size=12)
_REPETITIVE_BYTES = st.lists(
    st.builds(bytes.__mul__, _BYTE_CHUNKS, st.integers(1, 14)), max_size=6
).map(b"".join)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("spill"))


def _sort_suffixes(text, workspace, max_lcp):
    blocks = iter_suffixes_descending(np.frombuffer(text, np.uint8), workspace, max_lcp)
    return [
        entry
        for positions, lcps in blocks
        for entry in zip(positions.tolist(), lcps.tolist())
    ]


def _brute_force_sort_suffixes(text, max_lcp):
    order = [
        len(text),
        *sorted(range(len(text)), key=lambda start: text[start:], reverse=True),
    ]
    return [
        (b, len(os.path.commonprefix([text[a : a + max_lcp], text[b : b + max_lcp]])))
        for a, b in pairwise(order)
    ]


@settings(max_examples=250, deadline=None)
@given(
    text=_REPETITIVE_BYTES,
    copies=st.integers(1, 3),
    memory=st.sampled_from([32, 1 << 20]),
    block=st.sampled_from([2, 16, 999]),
    cap=st.integers(1, 60),
)
def test_suffix_order_and_lcp_match_brute_force_for_any_memory_limit(
    folder, text, copies, memory, block, cap
):
    assert _sort_suffixes(
        text * copies, SpillWorkspace(folder, memory, block), cap
    ) == _brute_force_sort_suffixes(text * copies, cap)


def test_sorts_fibonacci_word_with_worst_case_recursion_depth(folder):
    previous, text = b"a", b"ab"
    while len(text) < 4000:
        previous, text = text, text + previous
    assert _sort_suffixes(
        text, SpillWorkspace(folder, 512, 64), 254
    ) == _brute_force_sort_suffixes(text, 254)


def test_sorts_large_shard_in_bounded_memory_and_removes_spill_files(folder):
    workspace = SpillWorkspace(folder, 64 << 10, 2048)
    passage = generate_text(random.Random(1), 150_000).encode()
    buffer = SpillBuffer(workspace, np.uint8)
    for _ in range(2):
        buffer.append(np.frombuffer(passage, np.uint8))
    text = buffer.finish()
    position_sum = 0
    repeats = 0

    tracemalloc.start()
    for positions, lcps in iter_suffixes_descending(text, workspace, 200):
        position_sum = position_sum + positions.sum()
        repeats = repeats + np.count_nonzero(lcps == 200)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert (position_sum, repeats) == (sum(range(len(text))), len(passage) - 199)
    assert peak_bytes < len(
        text
    ), "the suffix array alone would take eight times as much"
    assert os.listdir(folder) == []


def test_spill_queue_preserves_order_in_both_directions(folder):
    with SpillQueue(SpillWorkspace(folder, 100, 5)) as queue:
        for start in range(0, 90, 3):
            for bucket in (7, 2):
                queue.push(bucket, np.arange(start, start + 3))
        assert np.concatenate(list(queue.drain(2))).tolist() == list(range(90))
        assert (
            np.concatenate(list(queue.drain_backwards(7))).tolist()
            == list(range(90))[::-1]
        )
