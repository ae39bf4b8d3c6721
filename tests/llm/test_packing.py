"""Tests for retrieval packing: lossless round trips, context window utilization and BM25 neighbour ranking."""

import cProfile
import math
import random
import struct
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import packing
from starloom.llm.arrays import offsets_to_segment_ids
from starloom.llm.batches import map_groups
from starloom.llm.jobs import retrieval_packing
from starloom.llm.packing import (
    InvertedIndex,
    Queries,
    TermVectors,
    assemble_sequences,
    pack_by_retrieval,
)
from tests.llm.brute_force import encode_text
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    generate_text,
    read_sample_rows,
    texts_by_id,
)
from tests.support import collect_sorted, settings


def _unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def _group_pieces(pieces, key_column, offset_column):
    """Group pieces by ``key_column``, sorted by ``offset_column``, and assert each group is contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        groups[piece[key_column]].append(piece)
    for group in groups.values():
        assert [piece[offset_column] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group[:-1]),
        ]
    return groups


def _make_topic_docs(num_docs, num_topics):
    rng = random.Random(1)
    topic_words = [
        [f"topic{topic}word{word}" for word in range(6)] for topic in range(num_topics)
    ]
    texts = (
        f"{generate_text(rng, 15)} {' '.join(rng.choices(topic_words[n % num_topics], k=9))}"
        for n in range(num_docs)
    )
    return [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]


def test_sample_documents_are_packed_losslessly_with_little_padding(spark, sample):
    pieces = retrieval_packing(spark, sample).collect()
    expected = {
        doc_id: encode_text(text, 1)
        for doc_id, text in texts_by_id(read_sample_rows("documents")).items()
    }
    lengths = {
        doc_id: sum(p.length for p in group)
        for doc_id, group in _group_pieces(pieces, "doc_id", "start").items()
    }
    assert lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    for piece in pieces:
        ids = expected[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert piece.doc_tokens == lengths[piece.doc_id]
    sizes = [
        sum(piece.length for piece in group)
        for group in _group_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(sizes) == 2048 and sum(sizes) > 0.99 * 2048 * len(sizes)


def test_edge_case_texts_round_trip_through_padded_sequences_regardless_of_partitioning(
    spark,
):
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, *(row[1] for row in _make_topic_docs(80, 5))]
    )
    packed_df = pack_by_retrieval(
        documents(spark, rows), 1, window=48, shard_bytes=2000
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 50_256, window=48).collect()
    }

    restored = {
        doc_id: [
            token
            for p in group
            for token in _unpack_token_ids(sequences[p.sequence_id].ids)[
                p.offset : p.offset + p.length
            ]
        ]
        for doc_id, group in _group_pieces(
            packed_df.collect(), "doc_id", "start"
        ).items()
    }
    assert restored == {
        doc_id: encode_text(text, 1) for doc_id, text in texts_by_id(rows).items()
    }
    for row in sequences.values():
        assert _unpack_token_ids(row.ids)[row.n_tokens :] == [50_256] * (
            0 if row.n_tokens.bit_count() == 1 else 48 - row.n_tokens
        )
    reordered_df = documents(spark, rows[::-1]).repartition(7)
    assert collect_sorted(
        pack_by_retrieval(reordered_df, 1, window=48, shard_bytes=2000)
    ) == collect_sorted(packed_df)


def test_window_is_filled_in_descending_bm25_order(spark):
    rows = _make_topic_docs(40, 4)
    term_freqs = [Counter(row[1].split()) for row in rows]
    doc_freqs = Counter(term for terms in term_freqs for term in terms)
    avg_doc_length = np.mean([c.total() for c in term_freqs])

    def compute_bm25(terms):
        length_norm = 1.2 * (0.25 + 0.75 * terms.total() / avg_doc_length)
        idf = {
            term: math.log(
                1 + (len(rows) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in term_freqs[0]
        }
        return sum(
            weight * terms[term] * 2.2 / (terms[term] + length_norm)
            for term, weight in idf.items()
        )

    packed_df = pack_by_retrieval(documents(spark, rows), 1, window=10**6)
    seed, *neighbours = collect_sorted(packed_df, "offset", "doc_id", "score")
    assert seed == (0, 0, 0)
    assert [score for _, _, score in neighbours] == pytest.approx(
        sorted(map(compute_bm25, term_freqs[1:]))[::-1], rel=1e-5
    )
    assert all(
        score == pytest.approx(compute_bm25(term_freqs[doc_id]), rel=1e-5)
        for _, doc_id, score in neighbours
    )


@pytest.mark.parametrize(
    ("topics", "shard_bytes", "least_share"),
    [(20, 1 << 23, 0.9), (20, 30_000, 0.6), (100, 30_000, 0.28)],
    ids=[
        "one shard",
        "topics too large for a shard",
        "small topics, where dealing at random gives 0.16",
    ],
)
def test_neighbours_match_seed_topic(spark, topics, shard_bytes, least_share):
    packed_df = pack_by_retrieval(
        documents(spark, _make_topic_docs(1200, topics)),
        1,
        window=200,
        shard_bytes=shard_bytes,
    )
    sequences = _group_pieces(packed_df.collect(), "sequence_id", "offset").values()
    on_topic = [
        (piece.doc_id - seed.doc_id) % topics == 0
        for seed, *neighbours in sequences
        for piece in neighbours
    ]
    assert np.mean(on_topic) > least_share


def test_selects_highest_scoring_unused_document_across_shards(spark):
    rows = _make_topic_docs(150, 30)
    term_freqs = [Counter(row[1].split()) for row in rows]
    doc_freqs = Counter(term for terms in term_freqs for term in terms)
    avg_doc_length = np.mean([c.total() for c in term_freqs])

    def compute_bm25(seed_id, doc_id):
        terms = term_freqs[doc_id]
        length_norm = 1.2 * (0.25 + 0.75 * terms.total() / avg_doc_length)
        idf = {
            term: math.log((len(rows) + 1) / (doc_freqs[term] + 0.5))
            for term in term_freqs[seed_id]
        }
        return sum(
            weight * terms[term] * 2.2 / (terms[term] + length_norm)
            for term, weight in idf.items()
        )

    packed_df = pack_by_retrieval(
        documents(spark, rows), 1, window=300, shard_bytes=5000
    )
    sequences = _group_pieces(packed_df.collect(), "sequence_id", "offset")
    unused_ids = set(range(len(rows)))
    for _, (seed, *neighbours) in sorted(sequences.items()):
        unused_ids.discard(seed.doc_id)
        for piece in neighbours:
            assert piece.score == pytest.approx(
                compute_bm25(seed.doc_id, piece.doc_id), rel=1e-5
            )
            assert all(
                compute_bm25(seed.doc_id, candidate_id) <= piece.score * (1 + 1e-5)
                for candidate_id in unused_ids
            )
            unused_ids.discard(piece.doc_id)
    assert not unused_ids
    assert collect_sorted(packed_df) == collect_sorted(
        pack_by_retrieval(documents(spark, rows), 1, window=300)
    )


def test_duplicate_documents_are_each_packed_once_into_full_windows(spark):
    text = "the same few words"
    duplicates_df = documents(spark, make_document_rows([text] * 600))
    pieces = pack_by_retrieval(
        duplicates_df, 1, window=23, shard_bytes=20_000
    ).collect()
    lengths = [
        sum(piece.length for piece in group)
        for group in _group_pieces(pieces, "doc_id", "start").values()
    ]
    assert lengths == [len(encode_text(text, 1))] * 600
    sizes = [
        sum(piece.length for piece in group)
        for group in _group_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert sum(size != 23 for size in sizes) <= 1


def test_retrieves_neighbour_matching_only_the_lowest_weight_seed_term(spark):
    rare_terms = " ".join(f"rare{i}" for i in range(100))
    texts = [
        f"{rare_terms} {rare_terms} light",
        rare_terms,
        "nothing in common",
        "light",
        "light",
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    actual = collect_sorted(
        pack_by_retrieval(documents(spark, rows), 1), "offset", "doc_id", "score"
    )
    assert [(doc_id, score > 0) for _, doc_id, score in actual[1:]] == [
        (1, True),
        (3, True),
        (4, True),
        (2, False),
    ]


def test_duplicate_documents_do_not_skew_shards(spark):
    rows = [
        (n, text if n % 3 else "the same few words " * 8, *rest)
        for n, text, *rest in _make_topic_docs(3000, 200)
    ]
    shard_sequences_df = pack_by_retrieval(
        documents(spark, rows), 1, window=10**9, shard_bytes=30_000
    )
    sizes = Counter(collect_sorted(shard_sequences_df, "sequence_id")).values()
    assert len(sizes) > 20 and max(sizes) < 2 * len(rows) / len(sizes)


def test_query_batch_peak_memory_is_under_twice_the_input_size():
    terms = np.random.default_rng(1).integers(0, 100_000, 2_000_000, np.uint32)
    tracemalloc.start()
    try:
        queries = Queries.of(terms, np.arange(0, len(terms) + 1, 200))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * terms.nbytes
    assert np.array_equal(queries.vocabulary[queries.terms], terms)
    assert np.allclose(queries.shares, np.bincount(queries.terms) / len(queries))


def test_shuffled_candidate_lists_per_seed_do_not_grow_with_file_count(
    spark, monkeypatch
):
    list_counts = []

    def map_groups_spy(df, key, *args):
        if key == "part":
            list_counts.append(df.filter("part = 0").count())
        return map_groups(df, key, *args)

    docs_df = documents(spark, _make_topic_docs(150, 30))
    expected = collect_sorted(pack_by_retrieval(docs_df, 1, window=300))
    monkeypatch.setattr("starloom.llm.packing.map_groups", map_groups_spy)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert (
            collect_sorted(
                pack_by_retrieval(
                    docs_df.repartition(16), 1, window=300, shard_bytes=30_000
                )
            )
            == expected
        )
    assert max(list_counts) == 4


def test_shard_search_returns_only_top_k_documents_meeting_min_score():
    vectors = TermVectors(
        np.full(5, 7, np.uint32),
        np.ones(5, np.uint8),
        np.arange(6),
        np.ones(5, np.int64),
    )
    index = InvertedIndex(vectors, np.array([1, 3, 2, 2, 0.5], np.float32))
    queries = Queries.of(np.array([7, 7, 7, 7, 3], np.uint32), np.arange(6))
    doc_indices, scores = index.best(queries, 2, np.array([0, 2, 3, 4, 0]))
    assert [
        sorted(row[valid_mask]) for row, valid_mask in zip(doc_indices, scores >= 0)
    ] == [[1, 2], [1, 2], [1], [], [0, 1]]


def _make_multilingual_docs(num_docs, num_languages):
    """Build term vectors for synthetic languages that share only numeric tokens. Some texts are empty or duplicated."""
    rng, texts = random.Random(2), []
    for doc_id in range(num_docs):
        words = [0] * 5 + rng.sample(range(1, 60), rng.randrange(30))
        texts.append(
            " ".join(
                [
                    *(f"l{doc_id % num_languages}w{word}" for word in words),
                    str(rng.randrange(500)),
                ]
            )
        )
    texts[::17], texts[::7] = [""] * len(texts[::17]), texts[1:2] * len(texts[::7])
    return TermVectors.of(pa.array(texts, pa.binary()))


def test_shard_search_is_vectorized_across_seeds():
    vectors = _make_multilingual_docs(300, 3)
    seeds = _make_multilingual_docs(4000, 3)
    index = InvertedIndex(vectors, vectors.repeats.astype(np.float32))
    profile = cProfile.Profile()
    profile.runcall(
        index.best, Queries.of(seeds.terms, seeds.offsets), 5, np.zeros(4000)
    )
    assert sum(entry.callcount for entry in profile.getstats()) < 4000


def test_scoring_avoids_cross_language_matrix_products(monkeypatch):
    product_sizes = []
    original_sums = packing.SeedGroup.sums

    def sums_spy(group, common_terms, num_docs, postings):
        product_sizes.append((len(common_terms), num_docs * len(group.seeds)))
        return original_sums(group, common_terms, num_docs, postings)

    monkeypatch.setattr(packing.SeedGroup, "sums", sums_spy)
    vectors = _make_multilingual_docs(1200, 4)
    queries = Queries.of(vectors.terms, vectors.offsets, vectors.kinds())
    InvertedIndex(vectors, vectors.repeats.astype(np.float32)).best(
        queries, 5, np.zeros(1200)
    )
    language_counts = Counter(vectors.kinds()[vectors.n_words > 0].tolist())
    assert (
        len(language_counts) == 4
        and max(num_terms for num_terms, _ in product_sizes) == 60
    )
    assert sum(num_pairs for num_terms, num_pairs in product_sizes if num_terms) == sum(
        count**2 for count in language_counts.values()
    )


@pytest.mark.parametrize("depth", [1, 9, 2000])
def test_grouped_search_matches_brute_force_top_k(depth):
    vectors = _make_multilingual_docs(1500, 2)
    seeds = _make_multilingual_docs(3000, 3)
    rng = np.random.default_rng(3)
    weights = rng.integers(1, 4, len(vectors.terms)).astype(np.float32) / 2
    min_scores = rng.integers(0, 3, 3000) * 4.0
    vocabulary = np.union1d(vectors.terms, seeds.terms)

    def to_dense_matrix(term_vectors, values):
        matrix = np.zeros((len(term_vectors.n_words), len(vocabulary)))
        matrix[
            offsets_to_segment_ids(term_vectors.offsets),
            np.searchsorted(vocabulary, term_vectors.terms),
        ] = values
        return matrix

    all_scores = to_dense_matrix(seeds, 1) @ to_dense_matrix(vectors, weights).T
    expected = np.argsort(-all_scores, kind="stable")[:, :depth]
    expected_scores = np.take_along_axis(all_scores, expected, axis=1)
    valid_mask = expected_scores >= min_scores[:, None]
    for group_keys in (seeds.kinds(), None):
        queries = Queries.of(seeds.terms, seeds.offsets, group_keys)
        doc_indices, scores = InvertedIndex(vectors, weights).best(
            queries, depth, min_scores
        )
        assert np.array_equal(scores, np.where(valid_mask, expected_scores, -1))
        assert np.array_equal(doc_indices[valid_mask], expected[valid_mask])


@pytest.mark.parametrize("vocabulary", [[], [0, 1, 2, 3, 9], [5, 1 << 31, 2**32 - 1]])
def test_term_lookup_handles_empty_dense_and_sparse_vocabularies(vocabulary):
    terms = [*range(11), 1 << 31, 2**32 - 2, 2**32 - 1]
    indices = packing.VocabularyIndex(np.array(vocabulary, np.uint32)).places(
        np.array(terms, np.uint32)
    )
    assert indices.tolist() == [
        vocabulary.index(term) if term in vocabulary else -1 for term in terms
    ]


def test_corpus_without_words_is_packed_in_doc_id_order(spark):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(["", None, "?!", " "])
    ]
    actual = collect_sorted(
        pack_by_retrieval(documents(spark, rows), 1), "offset", "doc_id", "score"
    )
    assert [(doc_id, score) for _, doc_id, score in actual] == [
        (doc_id, 0) for doc_id in range(4)
    ]
