"""Retrieval-based packing of lexically related documents into training sequences.

Each sequence starts with a *seed* document, and the seed's top unused BM25 neighbours across the corpus fill the
window. A document that overflows the window is split, and its remainder seeds a later sequence. When too few
unused tokens are left to fill the remainders' windows, the remainders become retrievable too, so only the final
sequence needs padding.

Seeds are queried in blocks. Each shard of unused documents is scored against the block, each task keeps the top-k
across its shards, the per-task results are merged, and neighbours are then assigned to the seeds sequentially. If
earlier seeds have exhausted a seed's candidates, it is retried in the next block rather than given a weaker match.
The search is exact, with cost proportional to seeds times documents. To reduce the cost per pair, seeds and
documents are grouped by their most frequent word, which avoids processing terms from other languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    changes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    stable_argsort,
)
from starloom.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    get_binary_buffers,
    pack_by_shard,
    map_groups,
    map_partitions,
    map_text_batches,
    rebatch_by_text_size,
    unpack_columns,
)
from starloom.llm.corpus import stored
from starloom.llm.tokenizer import broadcast_tokenizer, to_valid_utf8_texts, encoder_for
from starloom.llm.words import PUNCTUATION_SPLIT_TABLE, WordBatch
from starloom.operators.frames import aggregate
from starloom.storage.scratch import new_scratch_path, scratch_scope

# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

FREQUENCY_SLOTS = 1 << 22
"""Number of hash buckets for document frequencies, which caps the broadcast at 16 MiB."""

BLOCK_NEIGHBOURS, BLOCK_TOKENS = 1 << 19, 1 << 24
"""Per-block limits on requested neighbours and total seed tokens. Remaining seeds are deferred."""

CHUNKS_PER_BATCH = 1024
CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "score double, ids binary"
)

Neighbours = tuple[np.ndarray, np.ndarray]
"""Document numbers and scores, one row per seed, sorted by descending score and then ascending document number."""

Postings = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Parallel arrays with one entry per document term: local document index, vocabulary index and weight."""

_ENCODED_SCHEMA = (
    "doc_id bigint, digest bigint, n_bytes bigint, n_words bigint, doc_tokens bigint, "
    "ids binary, terms binary, repeats binary"
)
_INDEX_COLUMNS = ("row", "n_bytes", "n_words", "terms", "repeats")
_PLACEMENT_COLUMNS = ("start", "length", "sequence_id", "offset", "score")
_CHUNK_DTYPE = np.dtype(
    {"names": ["number", *_PLACEMENT_COLUMNS], "formats": [*[np.int64] * 5, np.float64]}
)
_DOCUMENTS, _WORDS = range(FREQUENCY_SLOTS, FREQUENCY_SLOTS + 2)
_SLICE_SLOTS = 1 << 16
_ROW_OVERHEAD_BYTES = 64
_SEEDS_PER_MERGE = 256
_CHUNKS_PER_WRITE = 1 << 15
_TERMS_PER_LOOKUP = 1 << 16
_LOCAL_SHARD_BYTES = 1 << 20
_SEARCHES_PER_CORE = 2
_ROW_GROUP_BYTES = 2 << 20
_MATRIX_CELLS, _MATRIX_TERMS = 1 << 20, 1 << 14
_SCORES_AT_ONCE = 1 << 19
_MATCHES_AT_ONCE = 1 << 15
_SMALLEST_KIND = 64
_MOST_KINDS = 16
_SEEDS_PER_GROUP = 4096
# Terms shared by more than this fraction of seed-document pairs are cheaper to score with a dense matrix product.
_DENSE_SHARE = 1 / 64


@dataclass(frozen=True)
class TermVectors:
    """Distinct 32-bit ``terms`` per text, delimited by ``offsets``, with frequencies (``repeats``) capped at 255."""

    terms: np.ndarray
    repeats: np.ndarray
    offsets: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermVectors:
        """Compute term frequencies for an array of binary texts."""
        words = WordBatch.split(texts, PUNCTUATION_SPLIT_TABLE)
        keys = offsets_to_segment_ids(words.offsets) << 32 | (
            words.hashes() >> 32
        ).view(np.int64)
        keys, term_freqs = np.unique(keys, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
        return cls(
            keys.astype(np.uint32),
            np.minimum(term_freqs, 255).astype(np.uint8),
            offsets,
            words.counts,
        )

    def kinds(self) -> np.ndarray:
        """Return each text's most frequent term, or 0 if it has none, as a rough proxy for its language."""
        top_terms = np.zeros(len(self.n_words), np.uint32)
        sizes = np.diff(self.offsets)
        starts = self.offsets[:-1][sizes > 0]
        max_indices = np.flatnonzero(
            self.repeats
            == np.maximum.reduceat(self.repeats, starts).repeat(sizes[sizes > 0])
        )
        top_terms[sizes > 0] = self.terms[
            max_indices[np.searchsorted(max_indices, starts)]
        ]
        return top_terms


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-level BM25 statistics; ``frequencies`` holds the document frequency of each hashed term."""

    frequencies: np.ndarray
    documents: int
    words: int

    @classmethod
    def count(cls, texts: DataFrame) -> CorpusStatistics:
        """Compute the statistics in a single pass, pre-aggregating within each partition."""

        def count_partition(batches: Batches) -> Iterator[Columns]:
            counts = np.zeros(FREQUENCY_SLOTS + 2, np.int64)
            for batch in rebatch_by_text_size(batches):
                vectors = TermVectors.of(batch["text"])
                np.add.at(counts, vectors.terms % FREQUENCY_SLOTS, 1)
                counts[_DOCUMENTS:] += batch.num_rows, vectors.n_words.sum()
            slots = np.flatnonzero(counts != 0)
            yield pack_by_shard(
                slots // _SLICE_SLOTS,
                places=slots.astype(np.uint16),
                counts=counts[slots],
            )

        def sum_slice(slice_id: int, batches: Batches) -> Iterator[Columns]:
            counts = np.zeros(_SLICE_SLOTS, np.int64)
            for batch in batches:
                np.add.at(
                    counts, *unpack_columns([batch], places=np.uint16, counts=np.int64)
                )
            is_totals = slice_id * _SLICE_SLOTS == _DOCUMENTS
            yield {
                "slice": [slice_id],
                "counts": [
                    (counts[:2] if is_totals else counts.astype(np.float32)).tobytes()
                ],
            }

        partial_counts = map_partitions(
            texts, count_partition, "shard int, places binary, counts binary"
        )
        slices = map_groups(
            partial_counts, "shard", sum_slice, "slice int, counts binary"
        )
        counts_by_slice = dict(slices.collect())
        frequencies = np.zeros(FREQUENCY_SLOTS, np.float32)
        totals = np.frombuffer(
            counts_by_slice.pop(_DOCUMENTS // _SLICE_SLOTS, bytes(16)), np.int64
        )
        for slice_id, counts in counts_by_slice.items():
            frequencies.reshape(-1, _SLICE_SLOTS)[slice_id] = np.frombuffer(
                counts, np.float32
            )
        return cls(frequencies, *totals.tolist())

    def weigh(self, vectors: TermVectors) -> np.ndarray:
        """Return the BM25 weight of each term in its text."""
        doc_freqs = self.frequencies[vectors.terms % FREQUENCY_SLOTS]
        idf = np.log((self.documents + 1) / (doc_freqs + 0.5))
        relative_lengths = vectors.n_words * (self.documents / max(self.words, 1))
        length_norm = (
            SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_lengths)
        ).astype(np.float32)
        tf = vectors.repeats.astype(np.float32)
        saturated_tf = (
            tf
            * (SATURATION + 1)
            / (tf + np.repeat(length_norm, np.diff(vectors.offsets)))
        )
        return idf * saturated_tf


def _group_similar_texts(
    group_keys: np.ndarray, sizes: np.ndarray, most: int
) -> list[np.ndarray]:
    """Group text indices by key and similar size, into sorted groups of at most ``most``. Rare keys are pooled.

    Groups of long texts come first because they score highest, so most later candidates are pruned before ranking.
    """
    _, group_keys, counts = np.unique(
        group_keys, return_inverse=True, return_counts=True
    )
    group_keys[
        counts[group_keys] < max(_SMALLEST_KIND, len(group_keys) / _MOST_KINDS)
    ] = -1
    order = np.lexsort((-sizes, group_keys))
    runs = np.split(order, np.flatnonzero(changes(group_keys[order])))[1:]
    groups = (
        np.sort(group)
        for run in runs
        for group in np.array_split(run, -(-len(run) // most))
    )
    return sorted(groups, key=lambda group: -sizes[group].max())


class VocabularyIndex:
    """Looks up terms in a sorted vocabulary. Terms are hashes, so their leading bits approximate their index."""

    def __init__(self, vocabulary: np.ndarray):
        self._count = len(vocabulary)
        self._shift = 31 - len(vocabulary).bit_length()
        self._terms = np.append(vocabulary, ~np.uint32(0))
        self._starts = np.zeros((1 << 32 - self._shift) + 1, np.int32)
        np.add.at(self._starts[1:], vocabulary >> self._shift, np.int32(1))
        self._starts.cumsum(out=self._starts)

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each term, or -1 if it is not found."""
        indices = self._starts.take(terms >> self._shift)
        indices += self._terms.take(indices) < terms
        unresolved = np.flatnonzero(self._terms.take(indices) < terms)
        indices[unresolved] = np.searchsorted(self._terms, terms[unresolved])
        return np.where(
            (self._terms.take(indices) == terms) & (indices < self._count), indices, -1
        )


class SeedGroup:
    """A subset of a block's ``seeds``, with one posting list per vocabulary term and the list ``sizes``.

    Posting lists are copied four entries at a time, so they are padded with a dummy column after the seed columns.
    """

    def __init__(self, queries: Queries, seeds: np.ndarray):
        starts = queries.offsets[seeds]
        ends = queries.offsets[seeds + 1]
        terms = np.concatenate(
            [
                queries.terms[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
        )
        self.seeds = seeds
        self.sizes = np.bincount(terms, minlength=len(queries.vocabulary)).astype(
            np.int16
        )
        seed_indices = (
            np.arange(len(seeds), dtype=np.uint16)
            .repeat(ends - starts)
            .take(stable_argsort(terms))
        )
        lengths = self.sizes[self.sizes > 0]
        is_seed = np.tile([True, False], len(lengths)).repeat(
            np.column_stack([lengths, -lengths % 4]).ravel()
        )
        columns = np.full(len(is_seed), len(seeds), np.uint16)
        columns[is_seed] = seed_indices
        self._fours, self._firsts = columns.view(np.uint64), sizes_to_offsets(
            (self.sizes + 3) // 4
        ).astype(np.int32)

    def _add(
        self,
        matrix: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Scatter-add each weight to its matrix row, in the columns of the seeds that contain its term."""
        quad_counts = (self.sizes.take(terms).astype(np.int64) + 3) >> 2
        offsets = sizes_to_offsets(quad_counts)
        shifts = self._firsts.take(terms) - offsets[:-1]
        sizes = 4 * quad_counts
        row_starts = rows * matrix.shape[1]
        batch_starts = np.searchsorted(
            offsets, np.arange(0, offsets[-1], _MATCHES_AT_ONCE // 4)
        )
        for start, end in pairwise([*batch_starts.tolist(), len(terms)]):
            quad_indices = shifts[start:end].repeat(quad_counts[start:end])
            quad_indices += np.arange(offsets[start], offsets[end])
            flat_indices = row_starts[start:end].repeat(sizes[start:end])
            flat_indices += self._fours.take(quad_indices).view(np.uint16)
            np.add.at(
                matrix.reshape(-1),
                flat_indices,
                weights[start:end].repeat(sizes[start:end]),
            )

    def sums(self, common: np.ndarray, num_docs: int, postings: Postings) -> np.ndarray:
        """Return a matrix with the summed weights of shared terms for each document-seed pair.

        The ``common`` terms are scored with a dense matrix product, and all others with the posting lists.
        """
        rows, terms, weights = postings
        # A term's code is its posting list size or, for a dense term, its negated 1-based index in the product.
        codes = self.sizes.copy()
        codes[common] = -1 - np.arange(len(common))
        codes = codes.take(terms)
        dense = np.flatnonzero(codes < 0)
        sparse = np.flatnonzero(codes > 0)
        doc_matrix = np.zeros((num_docs, len(common)))
        query_matrix = np.zeros((len(common), len(self.seeds) + 1))
        doc_matrix[rows.take(dense), -1 - codes.take(dense)] = weights.take(dense)
        self._add(query_matrix, np.arange(len(common)), common, np.ones(len(common)))
        scores = doc_matrix @ query_matrix
        self._add(scores, rows.take(sparse), terms.take(sparse), weights.take(sparse))
        return scores[:, :-1]


@dataclass(frozen=True)
class Queries:
    """Seed ``terms`` as indices into a sorted ``vocabulary``; ``shares`` is the fraction of seeds with each term."""

    vocabulary: np.ndarray
    shares: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, offsets: np.ndarray, kinds: np.ndarray | None = None
    ) -> Queries:
        """Build queries from each seed's distinct terms. Lookups are batched to limit memory for 64-bit indices."""
        term_ids = np.sort(terms)
        vocabulary = term_ids[changes(term_ids)]
        term_ids = term_ids.view(np.int32)
        vocab_index = VocabularyIndex(vocabulary)
        seed_fractions = np.zeros(len(vocabulary), np.float32)
        for start in range(0, len(terms), _TERMS_PER_LOOKUP):
            batch_slice = slice(start, start + _TERMS_PER_LOOKUP)
            term_ids[batch_slice] = vocab_index.places(terms[batch_slice])
            np.add.at(seed_fractions, term_ids[batch_slice], np.float32(1))
        seed_fractions /= len(offsets) - 1
        return cls(
            vocabulary,
            seed_fractions,
            term_ids,
            offsets,
            np.zeros(len(offsets) - 1) if kinds is None else kinds,
        )

    @cached_property
    def finder(self) -> VocabularyIndex:
        """Index for looking up document terms in the ``vocabulary``."""
        return VocabularyIndex(self.vocabulary)

    @cached_property
    def groups(self) -> list[SeedGroup]:
        """Seeds grouped by top term (``kinds``). Each task builds the posting lists once for all of its shards."""
        groups = [
            SeedGroup(self, seeds)
            for seeds in _group_similar_texts(
                self.kinds, np.diff(self.offsets), _SEEDS_PER_GROUP
            )
        ]
        _release_array_memory()
        return groups

    def __len__(self) -> int:
        return len(self.offsets) - 1


class InvertedIndex:
    """BM25 search over one shard, which looks up the shard's weighted terms in the seeds' posting lists."""

    def __init__(self, vectors: TermVectors, weights: np.ndarray):
        self._vectors = vectors
        self._weights = weights
        self._count = len(vectors.n_words)

    def scores(
        self, queries: Queries
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(documents, seeds, scores)`` tiles that cover each pair once, with one score row per document."""
        offsets = self._vectors.offsets
        sizes = np.diff(self._vectors.offsets)
        term_ids = queries.finder.places(self._vectors.terms)
        frequent_terms = np.flatnonzero(
            queries.shares > _DENSE_SHARE / len(queries.groups)
        )
        max_group_size = max(len(group.seeds) for group in queries.groups)
        for documents in _group_similar_texts(
            self._vectors.kinds(), sizes, _SCORES_AT_ONCE // max_group_size
        ):
            postings = concat_ranges(offsets[documents], sizes[documents])
            matched = np.flatnonzero(term_ids.take(postings) >= 0)
            rows = offsets_to_segment_ids(
                np.searchsorted(matched, sizes_to_offsets(sizes[documents]))
            )
            postings = postings.take(matched)
            terms = term_ids.take(postings).astype(np.int64)
            # Round up to multiples of a power of two so that sums are exact and independent of summation order.
            weights = (
                np.ceil(self._weights.take(postings).astype(np.float64) * 2**24) / 2**24
            )
            doc_fractions = np.bincount(terms, minlength=len(queries.vocabulary)).take(
                frequent_terms
            ) / len(documents)
            for group in queries.groups:
                matches_per_doc = doc_fractions * group.sizes.take(frequent_terms)
                dense_terms = np.flatnonzero(
                    matches_per_doc > _DENSE_SHARE * len(group.seeds)
                )
                max_dense_terms = min(
                    _MATRIX_CELLS // max(len(documents), len(group.seeds)),
                    _MATRIX_TERMS,
                )
                dense_terms = frequent_terms[
                    dense_terms[
                        np.argsort(-matches_per_doc[dense_terms])[:max_dense_terms]
                    ]
                ]
                yield documents, group.seeds, group.sums(
                    dense_terms, len(documents), (rows, terms, weights)
                )

    def best(self, queries: Queries, depth: int, thresholds: np.ndarray) -> Neighbours:
        """Return the top ``depth`` documents that meet each query's score threshold, as indices into the shard.

        Rows with fewer results are padded with a negative score.
        """
        depth = min(depth, self._count)
        thresholds = thresholds.astype(np.float64)
        top_docs = np.zeros((len(queries), depth), np.int64)
        top_scores = np.full((len(queries), depth), -1.0)
        for documents, seeds, scores in self.scores(queries):
            columns, rows, values = _select_top_candidates(
                scores, thresholds[seeds], depth
            )
            seeds = seeds[columns]
            top_docs[seeds], top_scores[seeds] = _top_k_neighbours(
                depth, (top_docs[seeds], top_scores[seeds]), (documents[rows], values)
            )
            thresholds[seeds] = np.maximum(thresholds[seeds], top_scores[seeds, -1])
        return top_docs, top_scores


def _select_top_candidates(
    scores: np.ndarray, thresholds: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the columns that meet their threshold, their top ``depth`` qualifying rows, and scores padded with -1."""
    is_candidate = scores >= thresholds
    over_limit = np.flatnonzero(is_candidate.sum(axis=0, dtype=np.int32) > depth)
    if len(over_limit):
        column_scores = scores.T[over_limit]
        thresholds = thresholds.copy()
        column_scores.partition(-depth)
        thresholds[over_limit] = column_scores[:, -depth]
        is_candidate = scores >= thresholds
        excess = is_candidate.sum(axis=0, dtype=np.int32) - depth
        tied = np.flatnonzero(excess > 0)
        # Break ties at the cutoff by dropping the highest row indices.
        at_cutoff = scores[::-1, tied] == thresholds[tied]
        is_candidate[::-1, tied] &= ~(
            at_cutoff & (at_cutoff.cumsum(axis=0, dtype=np.int32) <= excess[tied])
        )
    flat_indices = np.flatnonzero(is_candidate)
    flat_indices = flat_indices.take(stable_argsort(flat_indices % len(thresholds)))
    rows, columns = np.divmod(flat_indices, len(thresholds))
    starts = np.flatnonzero(changes(columns))
    counts = np.diff(starts, append=len(flat_indices))
    is_valid = np.arange(counts.max(initial=0)) < counts[:, None]
    top_rows = np.zeros(is_valid.shape, np.int64)
    top_scores = np.full(is_valid.shape, -1.0)
    top_rows[is_valid], top_scores[is_valid] = rows, scores[rows, columns]
    return columns[starts], top_rows, top_scores


def _release_array_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, since the C allocator would otherwise retain it."""
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        # ``release_unused`` always acts on the default pool, regardless of which pool it is called on.
        pa.set_memory_pool(pool)
        pool.release_unused()


def _to_ragged_array(
    column: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_binary_buffers(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _vectors(rows: pa.RecordBatch) -> TermVectors:
    terms, offsets = _to_ragged_array(rows["terms"], np.uint32)
    return TermVectors(
        terms,
        get_binary_buffers(rows["repeats"])[0],
        offsets,
        rows["n_words"].to_numpy(),
    )


def _build_queries(seeds: pa.RecordBatch) -> Queries:
    vectors = _vectors(seeds)
    return Queries.of(vectors.terms, vectors.offsets, vectors.kinds())


def _rebatch_into_shards(batches: Batches, shard_bytes: int) -> Batches:
    """Rebatch rows into shards of ``shard_bytes`` of text, exceeding the limit by at most one row."""
    buffered, remaining_bytes = [], shard_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(batch["n_bytes"].to_numpy())
            count = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1,
                len(cumulative_bytes),
            )
            buffered.append(batch.slice(0, count))
            batch = batch.slice(count)
            remaining_bytes = remaining_bytes - cumulative_bytes[count - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], shard_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def _top_k_neighbours(depth: int, *parts: Neighbours) -> Neighbours:
    """Return the top ``depth`` neighbours per seed from partial results for the same seeds, sorted or not."""
    # Complex numbers sort by their real part first, and a stable sort is fast on already sorted runs.
    doc_numbers, scores = zip(*parts)
    ranked = np.concatenate(scores, axis=1, dtype=np.complex128)
    np.negative(ranked.real, out=ranked.real)
    np.concatenate(doc_numbers, axis=1, out=ranked.imag)
    ranked.sort(kind="stable")
    return ranked.imag[:, :depth].astype(np.int64), 0.0 - ranked.real[:, :depth]


def _search_shards(
    shards: Batches, statistics: CorpusStatistics, queries: Queries, depth: int
) -> Neighbours | None:
    """Return the top ``depth`` documents per query, or None if there are no shards.

    Documents that score below the running top-k threshold are pruned before ranking.
    """
    top_k, thresholds = [], np.zeros(len(queries))
    for shard in shards:
        shard = shard.sort_by("number")
        vectors = _vectors(shard)
        _release_array_memory()
        doc_numbers, scores = InvertedIndex(vectors, statistics.weigh(vectors)).best(
            queries, depth, thresholds
        )
        doc_numbers = shard["number"].to_numpy()[doc_numbers]
        doc_numbers, scores = _top_k_neighbours(depth, *top_k, (doc_numbers, scores))
        top_k = [(doc_numbers, scores)]
        if scores.shape[1] == depth:
            thresholds = scores[:, -1]
    return top_k[0] if top_k else None


def _merge_neighbours(parts: Iterable[Neighbours], depth: int) -> Neighbours:
    """Merge partial results into the top ``depth`` neighbours per seed, holding two in memory at a time."""
    return reduce(partial(_top_k_neighbours, depth), parts)


class DocumentNumbering:
    """Numbers documents in the order of ``rows``, which must hold every value of a ``monotonically_increasing_id``."""

    def __init__(self, rows: np.ndarray):
        self._firsts = sizes_to_offsets(np.bincount(rows >> 33))
        self._numbers = np.argsort(rows).astype(np.min_scalar_type(len(rows)))

    def added_to(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the batch with a ``number`` column derived from its ``row`` column."""
        partition_ids, row_offsets = np.divmod(batch["row"].to_numpy(), 1 << 33)
        doc_numbers = self._numbers[self._firsts[partition_ids] + row_offsets]
        return batch.append_column("number", pa.array(doc_numbers, pa.int64()))


class PackingState:
    """Greedy packing state: the tokens ``left`` in each document, and which documents are ``retrievable``."""

    def __init__(self, sizes: np.ndarray, window: int, max_bytes: int):
        self.sizes = sizes
        self.left = sizes.copy()
        self.retrievable = np.ones(len(sizes), bool)
        self.window = window
        self.unplaced = int(sizes.sum())
        self._most_bytes = max_bytes
        self._sequence = 0
        self._cut_scores = {}

    def next_seeds(self, most: int) -> np.ndarray:
        """Return the next block of seeds: remainders of split documents, then the first unused documents."""
        remainders = np.flatnonzero((self.left > 0) & ~self.retrievable)
        seeds = np.concatenate([remainders, np.flatnonzero(self.retrievable)[:most]])
        # Seeding all remaining windows at once would make most seeds compete for the same neighbours.
        count = int(np.minimum(self.left, self.window).sum()) // (4 * self.window) + 1
        if len(remainders) * self.window >= self.left.sum(where=self.retrievable):
            self.retrievable[remainders] = True
        else:
            count = max(count, len(remainders))
        seeds = seeds[: min(count, most)]
        return seeds[: np.searchsorted(np.cumsum(self.sizes[seeds]), BLOCK_TOKENS) + 1]

    def fill(
        self, seed: int, neighbours: np.ndarray, scores: np.ndarray
    ) -> list[tuple] | None:
        """Pack the seed with its top available neighbours and return the chunks.

        If the neighbours run out too early, pack nothing and return None.
        """
        seed_tokens = int(self.left[seed])
        is_available = self.retrievable[neighbours] & (neighbours != seed)
        allocations = [(seed, seed_tokens, self._cut_scores.get(seed, 0.0))]
        capacity = -seed_tokens % self.window
        num_bytes, allocated = 0, seed_tokens
        for document, score in zip(
            neighbours[is_available].tolist(), scores[is_available].tolist()
        ):
            if not capacity or num_bytes >= self._most_bytes:
                break
            length = min(int(self.left[document]), capacity)
            allocations.append((document, length, score))
            capacity = capacity - length
            allocated = allocated + length
            num_bytes = num_bytes + 4 * length + _ROW_OVERHEAD_BYTES
        if capacity and num_bytes < self._most_bytes and allocated < self.unplaced:
            return None

        chunks = []
        position = self._sequence * self.window
        for document, num_tokens, score in allocations:
            start = int(self.sizes[document] - self.left[document])
            end = position + num_tokens
            while position < end:
                sequence_id, offset = divmod(position, self.window)
                length = min(end - position, self.window - offset)
                chunks.append((document, start, length, sequence_id, offset, score))
                start = start + length
                position = position + length
            self.left[document] -= num_tokens
            self.retrievable[document] = False
            if self.left[document]:
                self._cut_scores[document] = score
            else:
                self._cut_scores.pop(document, None)
        self._sequence, self.unplaced = (
            -(-position // self.window),
            self.unplaced - allocated,
        )
        return chunks


class CorpusSearch:
    """Exact BM25 search over the encoded documents, which are numbered in the order of ``rows``."""

    def __init__(
        self,
        encoded_df: DataFrame,
        rows: np.ndarray,
        statistics: CorpusStatistics,
        shard_bytes: int,
    ):
        self._indexed = encoded_df.select(*_INDEX_COLUMNS)
        self._rows = rows
        self._shard_bytes = shard_bytes
        self._statistics = statistics
        self._numbering = DocumentNumbering(rows)
        self._last_shard = None
        self._shared = encoded_df.sparkSession.sparkContext.broadcast(
            (statistics, self._numbering)
        )

    def neighbours(
        self, seeds: np.ndarray, state: PackingState, depth: int
    ) -> Neighbours:
        """Return the top ``depth`` retrievable documents for each seed."""
        (remaining_docs,) = state.left.nonzero()
        remaining_bytes = 4 * state.sizes[
            remaining_docs
        ].sum() + _ROW_OVERHEAD_BYTES * len(remaining_docs)
        if self._last_shard is None and remaining_bytes <= self._shard_bytes:
            # The remaining documents fit in one shard, so collect them to avoid a Spark job per small final block.
            self._last_shard = self._numbering.added_to(
                self._fetch(remaining_docs, *_INDEX_COLUMNS)
            )
        if (local_shard := self._last_shard) is None:
            return self._search_all_shards(seeds, state.retrievable, depth)
        doc_numbers = local_shard["number"].to_numpy()
        queries = _build_queries(local_shard.take(np.searchsorted(doc_numbers, seeds)))
        shards = _rebatch_into_shards(
            [local_shard.filter(state.retrievable[doc_numbers])], _LOCAL_SHARD_BYTES
        )
        return _search_shards(shards, self._statistics, queries, depth)

    def _fetch(self, doc_numbers: np.ndarray, *columns: str) -> pa.RecordBatch:
        """Collect the given columns for these documents, in the order of ``doc_numbers``."""
        lookup_table = pa.table(
            {"row": self._rows[doc_numbers], "place": np.arange(len(doc_numbers))}
        )
        matched_df = self._indexed.join(
            F.broadcast(self._indexed.sparkSession.createDataFrame(lookup_table)), "row"
        )
        _release_array_memory()
        batch = pa.concat_batches(
            matched_df.select("place", *columns).toArrow().to_batches()
        )
        _release_array_memory()
        return batch.sort_by("place")

    def _search_all_shards(
        self, seeds: np.ndarray, retrievable: np.ndarray, depth: int
    ) -> Neighbours:
        spark = self._indexed.sparkSession
        corpus_broadcast = self._shared
        shard_bytes = self._shard_bytes
        block_broadcast = spark.sparkContext.broadcast(
            (
                _build_queries(self._fetch(seeds, *_INDEX_COLUMNS)),
                np.packbits(retrievable),
            )
        )
        _release_array_memory()

        def to_row(
            part_id: int, doc_numbers: np.ndarray, scores: np.ndarray
        ) -> Columns:
            serialized = {
                "numbers": [doc_numbers.tobytes()],
                "scores": [scores.tobytes()],
            }
            return {"part": [part_id], "seeds": [len(doc_numbers)]} | serialized

        def from_row(row: dict) -> Neighbours:
            doc_numbers = np.frombuffer(row["numbers"], np.int64)
            scores = np.frombuffer(row["scores"], np.float64)
            return doc_numbers.reshape(row["seeds"], -1), scores.reshape(
                row["seeds"], -1
            )

        def search_partition(batches: Batches) -> Iterator[Columns]:
            (statistics, numbering), (queries, bitmap) = (
                corpus_broadcast.value,
                block_broadcast.value,
            )
            is_retrievable = np.unpackbits(bitmap).view(bool)
            candidates = (
                batch.filter(is_retrievable[batch["number"].to_numpy()])
                for batch in map(numbering.added_to, batches)
            )
            if top_k := _search_shards(
                _rebatch_into_shards(candidates, shard_bytes),
                statistics,
                queries,
                depth,
            ):
                for part_id, start in enumerate(
                    range(0, len(queries), _SEEDS_PER_MERGE)
                ):
                    yield to_row(
                        part_id,
                        *(values[start : start + _SEEDS_PER_MERGE] for values in top_k),
                    )

        def merge_part(part_id: int, batches: Batches) -> Iterator[Columns]:
            yield to_row(
                part_id,
                *_merge_neighbours(
                    (from_row(row) for batch in batches for row in batch.to_pylist()),
                    depth,
                ),
            )

        schema = "part int, seeds int, numbers binary, scores binary"
        # Each task shuffles one neighbour list per seed, so scale the task count with cores, not corpus size.
        indexed_df = self._indexed.coalesce(
            _SEARCHES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        merged_df = map_groups(
            map_partitions(indexed_df, search_partition, schema),
            "part",
            merge_part,
            schema,
        )
        with scratch_scope(spark):
            parts = stored(merged_df).toArrow().sort_by("part").to_pylist()
        block_broadcast.destroy()
        return tuple(map(np.vstack, zip(*map(from_row, parts))))


def fill_windows(search: CorpusSearch, state: PackingState) -> Iterator[tuple]:
    """Greedily pack all documents, yielding ``(document, start, length, sequence, offset, score)`` per chunk.

    Ties, including zero scores, go to the first unused document. The search depth increases while most
    seeds exhaust their candidates, as happens in a large cluster of duplicates.
    """
    num_docs = len(state.sizes)
    depth = base_depth = min(
        32 + 4 * state.window * num_docs // state.unplaced, num_docs
    )
    while state.unplaced:
        seeds = state.next_seeds(max(BLOCK_NEIGHBOURS // depth, 1))
        num_deferred = 0
        for seed, neighbours, scores in zip(
            seeds.tolist(), *search.neighbours(seeds, state, depth)
        ):
            chunks = state.fill(seed, neighbours, scores)
            num_deferred += chunks is None
            yield from chunks or ()
        if 2 * num_deferred > len(seeds):
            depth = min(4 * depth, num_docs)
        elif 8 * num_deferred < len(seeds):
            depth = max(depth // 2, base_depth)


def _materialize_balanced(rows: DataFrame) -> DataFrame:
    """Materialize to a scratch table with small row groups, so that equal-sized file splits carry equal work."""
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def pack_by_retrieval(
    docs: DataFrame,
    end_id: int,
    window: int = 2048,
    tokenizer_path: str | None = None,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack the token ids of all documents, each followed by ``end_id``, into sequences of at most ``window`` tokens.

    Returns one row per chunk: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, the document's BM25 retrieval ``score``, and the ``ids`` as
    little-endian unsigned 32-bit integers. Every token belongs to exactly one chunk, and the result does not
    depend on the input's partitioning or order. A null or empty text yields only ``end_id``, ties go to the smaller
    ``doc_id``, and duplicate rows are each packed. See ``starloom.llm.corpus`` for other input conventions.

    Neighbours are assigned on the driver, which holds a few numbers per document and one block of seeds.

    Args:
        shard_bytes: Bytes of text a task indexes at once, using about 20x as much memory. All shards are searched.
            Each sequence is assembled in one task, so it also ends at this size even if the window is larger.
    """
    if min(window, shard_bytes) < 1:
        raise ValueError("window and shard_bytes must be positive")
    spark = docs.sparkSession
    texts = to_valid_utf8_texts(docs)
    statistics = CorpusStatistics.count(texts)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)
    if not statistics.documents:
        return spark.createDataFrame([], CHUNK_SCHEMA)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        vectors = TermVectors.of(batch["text"])
        ids, id_offsets = encoder_for(tokenizer_broadcast.value).encode(
            batch["text"], end_id
        )
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "n_bytes": np.diff(get_binary_buffers(batch["text"])[1])
            + _ROW_OVERHEAD_BYTES,
            "n_words": vectors.n_words,
            "doc_tokens": np.diff(id_offsets),
            "ids": to_binary_array(ids, id_offsets),
            "terms": to_binary_array(vectors.terms, vectors.offsets),
            "repeats": to_binary_array(vectors.repeats, vectors.offsets),
        }

    def split_into_chunks(batches: Batches) -> Iterator[Columns]:
        _release_array_memory()
        for batch in batches:
            ids, id_offsets = _to_ragged_array(
                batch["ids"], encoder_for(tokenizer_broadcast.value).id_type
            )
            placements = batch["places"].flatten()
            parent_indices = batch["places"].value_parent_indices().to_numpy()
            for batch_start in range(0, len(placements), CHUNKS_PER_BATCH):
                doc_indices = parent_indices[
                    batch_start : batch_start + CHUNKS_PER_BATCH
                ]
                columns = dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        placements.slice(batch_start, CHUNKS_PER_BATCH).flatten(),
                    )
                )
                spans = zip(
                    (id_offsets[doc_indices] + columns["start"].to_numpy()).tolist(),
                    columns["length"].to_pylist(),
                )
                yield columns | {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "doc_tokens": batch["doc_tokens"].take(doc_indices),
                    "ids": [
                        ids[start : start + length].astype("<u4").tobytes()
                        for start, length in spans
                    ],
                }

    encoded_df = map_text_batches(
        texts.selectExpr("*", "xxhash64(text) AS digest"), encode_batch, _ENCODED_SCHEMA
    )
    encoded_df = _materialize_balanced(
        encoded_df.selectExpr("*", "monotonically_increasing_id() AS `row`")
    )
    ordered_df = encoded_df.orderBy("doc_id", "digest").select("row", "doc_tokens")
    row_ids, token_counts = (
        column.to_numpy() for column in ordered_df.toArrow().columns
    )

    chunks = fill_windows(
        CorpusSearch(encoded_df, row_ids, statistics, shard_bytes),
        PackingState(token_counts, window, shard_bytes),
    )
    path = new_scratch_path(spark, "places")
    while len(
        chunk_batch := np.fromiter(islice(chunks, _CHUNKS_PER_WRITE), _CHUNK_DTYPE)
    ):
        table = pa.table(
            {"row": row_ids[chunk_batch["number"]]}
            | {name: chunk_batch[name] for name in _PLACEMENT_COLUMNS}
        )
        spark.createDataFrame(table).write.mode("append").parquet(path)
    placements_df = aggregate(
        spark.read.parquet(path),
        ["row"],
        f"collect_list(struct({', '.join(_PLACEMENT_COLUMNS)})) AS places",
    )
    return map_partitions(
        encoded_df.select("row", "doc_id", "doc_tokens", "ids").join(
            placements_df, "row"
        ),
        split_into_chunks,
        CHUNK_SCHEMA,
    )


def assemble_sequences(chunks: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate chunks into training rows: ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers, padded to ``window`` unless ``n_tokens`` is a power of two.
    """
    sequences_df = aggregate(
        chunks,
        ["sequence_id"],
        "sum(length) AS n_tokens",
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces",
    )
    width_expr = f"4 * if(bit_count(n_tokens) = 1, n_tokens, {window})"
    concat_expr = "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more))"
    padded_expr = f"rpad({concat_expr}, {width_expr}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids"
    doc_exprs = "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    return sequences_df.selectExpr("sequence_id", "n_tokens", *doc_exprs, padded_expr)
