"""Perplexity-based quality filtering with interpolated modified Kneser-Ney models trained on trusted text.

One model per language is estimated as in Chen and Goodman (1998) by aggregating n-gram counts, and texts are
scored by joining their n-grams to it. Texts are split on ASCII whitespace, with A-Z lowercased and one
end-of-text token appended.

Models are not pruned. Each n-gram stores small integers, which take far less space than probabilities: its own
count and, for its use as a context, the total count of its successors and how many of them have a count of 1, 2
and 3+. Highest-order n-grams use raw counts, and lower orders use continuation counts (distinct preceding words).

The n-grams of a text are several times its size. Counting and scoring therefore run in a few passes (waves),
each of which scans the texts, shuffles a subset of the n-grams, and frees that space for the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import (
    GOLDEN_RATIO,
    changes,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    sum_runs,
    sort_hashes,
)
from starloom.llm.batches import Batches, Columns, map_groups, map_text_batches
from starloom.llm.corpus import (
    primary_language_subtag,
    filter_documents,
    stored,
    materialize_by_part,
    select_texts,
)
from starloom.llm.count_table import (
    CountTable,
    KeyCounts,
    Lookup,
    compress_matrix,
    iter_shard_slices,
    decompress_matrix,
)
from starloom.llm.words import HashedNGrams
from starloom.operators.frames import aggregate, union_all
from starloom.operators.skew import lookup_join
from starloom.storage.scratch import PartitionedScratchTable

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
"""Discounts for counts of 1, 2 and 3+, used when the training text is too small or too regular to estimate them."""

QUANTILE_BINS_PER_DECADE = 1000

TASK_BYTES = 12 << 20
"""Per-task memory budget, measured as the bytes of text processed at once times the model order."""

WAVE_BYTES, MAX_WAVES = 48 << 20, 8
"""Target bytes of text per pass, and the maximum number of passes. At the cap, passes grow to keep the work linear."""

_LANGUAGE_EXPR = f"{primary_language_subtag('lang')} AS language"
_SEED_EXPR = f"xxhash64({primary_language_subtag('lang')}) AS seed"
_COUNTERS, _BYTES_PER_TOKEN = 5, 6

# The part ID of n-grams passed on to the next lower order. Parts numbered from 0 hold model data.
_LOWER_ORDER = -1
_PACKED_SCHEMA = "part int, shard int, keys binary, counts binary"


@dataclass(frozen=True)
class KneserNeyModels:
    """Kneser-Ney models for all languages.

    Attributes:
        counts: the count and successor statistics of each n-gram. A language's seed is the key of its empty
            context. Each language also has one count-of-counts entry per order, for counts of 1, 2, 3 and 4.
    """

    order: int
    counts: CountTable


def _total_text_bytes(texts: DataFrame) -> int:
    """Return the total text size, counting each text's start and end markers as words. The minimum is 1."""
    return (
        texts.selectExpr(f"sum(length(text) + {2 * _BYTES_PER_TOKEN}L)").first()[0] or 1
    )


def _num_passes(total_bytes: int) -> int:
    return min(math.ceil(total_bytes / WAVE_BYTES), MAX_WAVES)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash n-grams to the same keys as ``HashedNGrams``. Each column is a language seed followed by word hashes."""
    seeds, *words = ngrams
    return (
        reduce(lambda acc, word: mix64(acc * GOLDEN_RATIO + word), words)
        if words
        else seeds
    )


def _count_of_counts_key(seeds: np.ndarray, length: int) -> np.ndarray:
    """Return the key of each language's count-of-counts entry for the given n-gram length."""
    return mix64(seeds - np.uint64(length))


def _aggregate_ngrams(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group n-grams by key and return the sorted distinct keys, their n-grams, and their summed counts."""
    keys, sort_order = sort_hashes(_hash_ngrams(ngrams))
    run_starts = np.flatnonzero(changes(keys))
    return (
        keys[run_starts],
        ngrams.take(sort_order[run_starts], axis=1),
        sum_runs(counts.take(sort_order), run_starts),
    )


def _pack_ngrams(ngrams: np.ndarray, num_groups: int) -> Iterator[tuple]:
    """Count the n-grams, partition them by key, and yield one dictionary-encoded row per group.

    Each row holds a vocabulary and a compressed matrix of vocabulary indices, with the counts as its last row.
    """
    keys, ngrams, counts = _aggregate_ngrams(ngrams, np.ones(ngrams.shape[1], np.uint8))
    for group, span in iter_shard_slices(keys, num_groups):
        codes, vocabulary = pd.factorize(ngrams[:, span].ravel())
        yield _LOWER_ORDER, group, vocabulary.tobytes(), compress_matrix(
            np.vstack([codes.reshape(len(ngrams), -1), counts[span]])
        )


def _unpack_ngrams(batches: Batches) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = [], []
    for packed_row in (row for batch in batches for row in batch.to_pylist()):
        matrix = decompress_matrix(packed_row["counts"])
        ngrams.append(np.frombuffer(packed_row["keys"], np.uint64).take(matrix[:-1]))
        counts.append(matrix[-1])
    return np.hstack(ngrams), np.concatenate(counts)


def _packed_rows_to_columns(packed_rows: list[tuple]) -> Columns:
    return {
        name: [row[i] for row in packed_rows]
        for i, name in enumerate(("part", "shard", "keys", "counts"))
    }


@dataclass(frozen=True)
class _NgramCounter:
    """Counts n-grams in ``waves`` passes, each hash-partitioned into ``groups``, for a table of ``shards`` shards.

    An n-gram is assigned to a pass by its second-to-last word. Its suffixes down to the bigram share that word,
    so their counts are complete within the pass; only unigram counts need all passes.
    """

    order: int
    waves: int
    groups: int
    shards: int

    def _longest_grams(self, batch: pa.RecordBatch, wave: int) -> Columns:
        seeds = batch["seed"].to_numpy()
        tokens = HashedNGrams.of(batch["text"], 1, seeds)
        word_hashes, slots = tokens.keys[0].view(np.uint64), tokens.token_slots
        slots = slots.compress(
            (word_hashes[slots - 1] >> 32) * self.waves >> 32 == wave
        )
        text_indices = offsets_to_segment_ids(np.searchsorted(slots, tokens.offsets))
        rows = [
            word_hashes[np.maximum(slots - lag, tokens.offsets[text_indices])]
            for lag in reversed(range(self.order))
        ]
        return _packed_rows_to_columns(
            list(
                _pack_ngrams(
                    np.stack([seeds.view(np.uint64)[text_indices], *rows]), self.groups
                )
            )
        )

    def _count_group(self, _: int, batches: Batches) -> Iterator[Columns]:
        """Aggregate n-grams of one order, and yield their model entries and their suffixes for the next lower order."""
        keys, ngrams, counts = _aggregate_ngrams(*_unpack_ngrams(batches))
        length = len(ngrams) - 1
        zeros = np.zeros(len(keys), np.uint8)
        for entries in (
            KeyCounts(keys, np.stack([counts, *[zeros] * (_COUNTERS - 1)])),
            KeyCounts.summed(
                _hash_ngrams(ngrams[:-1]),
                [zeros, counts, counts == 1, counts == 2, counts > 2],
            ),
            KeyCounts.summed(
                _count_of_counts_key(ngrams[0], length),
                [zeros, *(counts == k for k in (1, 2, 3, 4))],
            ),
        ):
            yield _packed_rows_to_columns(
                [
                    (shard_row[0] * self.waves // self.shards, *shard_row)
                    for shard_row in entries.pieces(self.shards)
                ]
            )
        if length > 1:
            num_groups = self.groups if length > 2 else self.shards
            yield _packed_rows_to_columns(
                list(_pack_ngrams(np.delete(ngrams, 1, axis=0), num_groups))
            )

    def parts(self, texts: DataFrame) -> Iterator[DataFrame]:
        """Yield the model's partial counts in parts made of whole shards. Each is deleted when the next is requested."""
        stages = []

        def run_count_stage(
            ngram_dfs: list[DataFrame], sources: list[PartitionedScratchTable]
        ) -> PartitionedScratchTable:
            stages.append(
                materialize_by_part(
                    map_groups(
                        union_all(ngram_dfs), "shard", self._count_group, _PACKED_SCHEMA
                    )
                )
            )
            for source in sources:
                source.remove(_LOWER_ORDER)
            return stages[-1]

        unigram_dfs, unigram_sources = [], []
        for wave in range(self.waves):
            ngrams, sources = (
                map_text_batches(
                    texts, partial(self._longest_grams, wave=wave), _PACKED_SCHEMA
                ),
                [],
            )
            for _ in range(self.order - 1):
                stage = run_count_stage([ngrams], sources)
                ngrams, sources = stage.read(_LOWER_ORDER), [stage]
            unigram_dfs = [*unigram_dfs, ngrams]
            unigram_sources = unigram_sources + sources
        run_count_stage(unigram_dfs, unigram_sources)

        for part in range(self.waves):
            yield union_all(stage.read(part) for stage in stages)
            for stage in stages:
                stage.remove(part)


def train_kneser_ney(trusted_docs: DataFrame, order: int = 3) -> KneserNeyModels:
    """Train one model per ``lang`` on all rows. Texts without a language share a separate model."""
    if order < 1:
        raise ValueError("order must be positive")
    texts = select_texts(trusted_docs, _SEED_EXPR).drop("doc_id")
    total_bytes = _total_text_bytes(texts)
    num_waves = _num_passes(total_bytes)
    num_shards = math.ceil(order * total_bytes / TASK_BYTES)
    parts = _NgramCounter(
        order, num_waves, math.ceil(num_shards / num_waves), num_shards
    ).parts(texts)
    return KneserNeyModels(
        order, CountTable.store(trusted_docs.sparkSession, parts, num_shards, _COUNTERS)
    )


def _estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+. Each input column holds the count-of-counts for 1 to 4."""
    count_of_counts = count_of_counts.astype(np.float64)
    counts = np.array([[1], [2], [3]])
    with np.errstate(divide="ignore", invalid="ignore"):
        estimates = counts - (counts + 1) * count_of_counts[0] * count_of_counts[1:] / (
            (count_of_counts[0] + 2 * count_of_counts[1]) * count_of_counts[:3]
        )
    is_valid = ((estimates > 0) & (estimates < counts)).all(axis=0)
    return np.where(is_valid, estimates, np.array(FALLBACK_DISCOUNTS)[:, None])


def _build_lookup_keys(
    batch: pa.RecordBatch, order: int
) -> tuple[np.ndarray, HashedNGrams]:
    """Build one row of keys per order: each slot's n-gram, then each text's empty context and count-of-counts."""
    seeds = batch["seed"].to_numpy().view(np.uint64)
    ngrams = HashedNGrams.of(batch["text"], order, seeds)
    language_keys = [
        np.concatenate([seeds, _count_of_counts_key(seeds, length)])
        for length in range(1, order + 1)
    ]
    return np.hstack([ngrams.keys.view(np.uint64), language_keys]), ngrams


def _score_block(batch: pa.RecordBatch, lookup: Lookup, order: int) -> Columns:
    """Score each text in a batch.

    ``unknown`` is the log10 probability of an out-of-vocabulary (OOV) word, and ``gain`` is the text's log10
    probability minus that of the same number of OOV words.
    """
    keys, ngrams = _build_lookup_keys(batch, order)
    (counts, totals, *successor_counts), indices = lookup(keys)
    ngram_indices, language_indices, count_of_counts_indices = np.split(
        indices, [-2 * batch.num_rows, -batch.num_rows], axis=1
    )
    slots = ngrams.token_slots
    n_tokens = np.diff(ngrams.offsets) - 1
    discounts = [
        _estimate_discounts(
            np.stack([row[order_indices] for row in (totals, *successor_counts)])
        )
        for order_indices in count_of_counts_indices
    ]

    vocab_counts = np.stack([row[language_indices[0]] for row in successor_counts])
    total = totals[language_indices[0]]
    uniform_prob = 1 / (vocab_counts.sum(axis=0) + 1)
    oov_log_prob = np.log10(
        np.where(
            total,
            (discounts[0] * vocab_counts).sum(axis=0)
            / np.maximum(total, 1)
            * uniform_prob,
            1,
        )
    )

    probabilities = np.repeat(uniform_prob, n_tokens)
    contexts = np.repeat(language_indices[0], n_tokens)
    for order_indices, order_discounts in zip(ngram_indices, discounts):
        count = counts[order_indices[slots]]
        total = totals[contexts]
        discounted_count = count.astype(np.float64)
        backoff_mass = 0.0
        count_buckets = np.minimum(count, 3)
        for bucket, (discount, num_successors) in enumerate(
            zip(order_discounts, successor_counts), 1
        ):
            discount = np.repeat(discount, n_tokens)
            discounted_count -= discount * (count_buckets == bucket)
            backoff_mass += discount * num_successors[contexts]
        probabilities = np.where(
            total,
            (discounted_count + backoff_mass * probabilities) / np.maximum(total, 1),
            probabilities,
        )
        contexts = order_indices[slots - 1]
    return {
        "doc_id": batch["doc_id"],
        "language": batch["language"],
        "n_tokens": n_tokens,
        "unknown": pa.array(oov_log_prob, mask=~vocab_counts.any(axis=0)),
        "gain": np.add.reduceat(
            np.log10(probabilities), sizes_to_offsets(n_tokens)[:-1]
        )
        - n_tokens * oov_log_prob,
    }


def compute_perplexities(docs: DataFrame, models: KneserNeyModels) -> DataFrame:
    """Return ``language``, ``n_tokens`` and ``perplexity`` (null if the language has no model) for each ``doc_id``."""
    texts = select_texts(docs, _LANGUAGE_EXPR, _SEED_EXPR)
    order = models.order
    total_bytes = _total_text_bytes(texts)
    num_waves = _num_passes(total_bytes)
    num_blocks = math.ceil(order * total_bytes / (num_waves * TASK_BYTES))
    estimated_keys = order * total_bytes // (num_waves * _BYTES_PER_TOKEN)
    bucket_expr = f"pmod(xxhash64(doc_id, length(text)), {num_waves * num_blocks})"
    schema = (
        "doc_id bigint, language string, n_tokens bigint, unknown double, gain double"
    )

    def list_keys(batch: pa.RecordBatch) -> np.ndarray:
        return _build_lookup_keys(batch, order)[0]

    def score_wave(wave: int) -> DataFrame:
        wave_texts = texts.where(f"{bucket_expr} % {num_waves} = {wave}").selectExpr(
            "*", f"int({bucket_expr} DIV {num_waves}) AS block"
        )
        return stored(
            models.counts.join(
                wave_texts,
                list_keys,
                estimated_keys,
                partial(_score_block, order=order),
                schema,
            )
        )

    scored = aggregate(
        union_all(map(score_wave, range(num_waves))),
        ["doc_id"],
        "min(language) AS language",
        "sum(n_tokens) DIV count(*) AS n_tokens",
        "min_by(unknown, language) AS unknown",
        # Sum as decimals so that the result does not depend on row order.
        "double(sum(CAST(gain AS DECIMAL(28, 14)))) / count(*) AS gain",
    )
    return scored.selectExpr(
        "doc_id",
        "language",
        "n_tokens",
        "pow(10, -unknown - gain / n_tokens) AS perplexity",
    )


def with_quantiles(scored: DataFrame) -> DataFrame:
    """Add a ``quantile`` column: the fraction of documents in the same language with a lower perplexity.

    Quantiles come from a histogram of all documents with bins 0.23% wide; documents in the same bin tie.
    """
    binned = scored.selectExpr(
        "*", f"floor({QUANTILE_BINS_PER_DECADE} * log10(perplexity)) AS bin"
    )
    histogram = aggregate(
        binned.where("bin IS NOT NULL"), ["language", "bin"], "count(*) AS size"
    )
    count_below_expr = "sum(size) OVER (PARTITION BY language ORDER BY bin) - size"
    quantile_expr = f"({count_below_expr}) / sum(size) OVER (PARTITION BY language)"
    quantiles = histogram.selectExpr("language", "bin", f"{quantile_expr} AS quantile")
    return lookup_join(binned, stored(quantiles), ["language", "bin"], "left").select(
        *scored.columns, "quantile"
    )


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, keep_fraction: float = 0.9, order: int = 3
) -> DataFrame:
    """Return ``language``, ``n_tokens``, ``perplexity``, per-language ``quantile`` and ``keep`` for each ``doc_id``.

    Documents must have a ``lang`` column. In each language, the ``keep_fraction`` of documents with the lowest
    perplexity is kept, including ties at the cutoff. A language without trusted text cannot be scored: its
    documents have a null perplexity and are kept. A null or empty text consists of just the end-of-text token,
    and rows with a duplicate ID produce a single row. See ``starloom.llm.corpus`` for other input conventions.

    Args:
        trusted_ids: the ``doc_id`` of known high-quality documents. The models are trained on all of their
            n-grams. These documents are also scored, and rank first because they are in the training data.
    """
    models = train_kneser_ney(filter_documents(docs, trusted_ids), order)
    ranked = with_quantiles(stored(compute_perplexities(docs, models)))
    return ranked.selectExpr(
        "*", f"coalesce(quantile < {keep_fraction}D, true) AS keep"
    )
