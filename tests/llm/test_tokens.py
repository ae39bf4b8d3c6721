"""Tests for token IDs and token files against a reference that encodes each text without splitting it."""

import random
import struct
import zlib
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import tokenizer as tokenizer_module
from starloom.llm.jobs import token_parquet
from starloom.llm.memo import DirectMappedCache
from starloom.llm.token_files import (
    TokenLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from starloom.llm.tokenizer import PieceEncoder
from tests.llm.brute_force import encode_text, tokenizer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import get_physical_plan, collect_sorted

_SPACES = [*" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000", "  ", "\n\n"]
_FRAGMENTS = [*_SPACES, *"'.,!<|1é×ſ漢😀", "'s", "'ll", "a", "The", "<|endoftext|>"]
_TEXTS = st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=30
)
_BYTES = st.binary(max_size=30) | st.sampled_from(
    [b"", b"\0", b"\0" * 23, b"a" * 23, b"a" * 279]
)


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(tokenizer().to_str())


def _encode(encoder, texts):
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary()), 7
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def _build_expected_token_stream(rows, eos_id):
    """Return ``(doc_id, global token offset, token IDs)`` for each document, ordered by ``doc_id``."""
    start, entries = 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        entries.append((doc_id, start, ids := encode_text(text, eos_id)))
        start += len(ids)
    return entries


@settings(max_examples=1000, deadline=None)
@given(st.lists(_TEXTS, min_size=1, max_size=4))
def test_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    assert _encode(encoder, texts) == [encode_text(text, 7) for text in texts]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "MEMO_PIECES", 16)
    encoder = PieceEncoder(tokenizer().to_str())
    rng = random.Random(1)
    for _ in range(20):
        text = generate_text(rng, 200, "fr")
        assert _encode(encoder, [text]) == [encode_text(text, 7)]


@given(st.lists(st.lists(_BYTES)), st.integers(1, 9))
def test_cached_results_match_uncached_function(batches, num_slots):
    def transform(value):
        return value[::-1] * (len(value) % 3) + b"!"

    cache = DirectMappedCache(transform, num_slots)
    for batch in batches * 2:
        assert cache(pa.array(batch, pa.binary())).to_pylist() == list(
            map(transform, batch)
        )


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        PieceEncoder(
            tokenizer()
            .to_str()
            .replace('"normalizer":null', '"normalizer":{"type":"Lowercase"}')
        )


def test_sample_tokenization_matches_reference(spark, sample):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, start, ids in _build_expected_token_stream(
            read_sample_rows("documents"), 2
        )
    ]
    assert collect_sorted(token_parquet(spark, sample)) == expected


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_follow_layout_and_round_trip_in_order_with_spark_and_pyarrow(
    spark, tmp_path, encoding, stored_as
):
    rng = random.Random(2)
    path = str(tmp_path / "corpus")
    rows = make_document_rows(
        [generate_text(rng, 150) for _ in range(900)] + EDGE_CASE_TEXTS
    )
    layout = TokenLayout(encoding, row_group_bytes=30_000, page_rows=16)
    write_token_files(
        documents(spark, rows + rows[:2]), path, 2, layout=layout, shards=3
    )

    expected = _build_expected_token_stream(rows + rows[:2], 2)
    files = sorted((tmp_path / "corpus" / "tokens").glob("*.parquet"))
    assert (
        collect_sorted(read_token_files(spark, path), "doc_id", "start", "ids")
        == expected
    )
    assert [
        ids for file in files for ids in pq.read_table(file)["ids"].to_pylist()
    ] == [row[2] for row in expected]
    assert len(files) == 3
    for footer in map(pq.read_metadata, files):
        doc_ids, *_, ids = map(footer.row_group(0).column, range(footer.num_columns))
        assert footer.num_row_groups > 1 and stored_as in ids.encodings
        assert doc_ids.has_column_index and ids.has_offset_index


def test_reads_support_column_pruning_predicate_pushdown_and_token_ranges(
    spark, tmp_path
):
    rng = random.Random(3)
    path = str(tmp_path / "corpus")
    rows = make_document_rows(generate_text(rng, 20) for _ in range(60))
    write_token_files(
        documents(spark, rows), path, 2, layout=TokenLayout(page_rows=4), shards=4
    )

    tokens_df = read_token_files(spark, path)
    assert "ids:" not in get_physical_plan(
        tokens_df.select("doc_id", "start", "n_tokens")
    )
    assert "EqualTo(doc_id,0)" in get_physical_plan(tokens_df.filter("doc_id = 0"))
    stream = [
        token for _, _, ids in _build_expected_token_stream(rows, 2) for token in ids
    ]
    for start, end in [
        (0, 1),
        (45, 1300),
        (len(stream) - 5, len(stream) + 5),
        (10**12, 10**12 + 1),
    ]:
        pieces = collect_sorted(
            read_token_range(spark, path, start, end), "start", "ids"
        )
        assert [token for _, ids in pieces for token in ids] == stream[start:end]
