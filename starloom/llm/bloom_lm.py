"""Train an n-gram language model backed by a log-frequency Bloom filter, and score documents with it.

Based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). Each training n-gram is counted
exactly, its count is quantised on a logarithmic scale, and it is inserted once per quantisation level.
A count is looked up by probing successive levels until the first miss.

Texts are tokenised on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Tokens are
identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import offsets_to_segment_ids
from starloom.llm.batches import (
    Batches,
    Columns,
    pack_by_shard,
    map_groups,
    map_text_batches,
    unpack_columns,
)
from starloom.llm.bloom import (
    BroadcastBloomFilter,
    build_filter_shard,
    get_shard_ids,
    shards_per_part,
    num_filter_words,
)
from starloom.llm.bloom_requests import REQUEST_SCHEMA, PartitionedBloomFilter
from starloom.llm.corpus import stored, select_texts
from starloom.llm.gram_join import sum_gram_weights
from starloom.llm.words import HashedNGrams
from starloom.operators.frames import aggregate

MAX_BROADCAST_BYTES = 512 << 20
"""Maximum filter size to broadcast. For larger filters, the lookup keys are shuffled to the shards instead."""

TEXT_BYTES_PER_SHARD = 16 << 20
COUNTING_BATCH_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20
"""Text bytes per block of lookups against a partitioned filter. Larger blocks shuffle fewer duplicate keys."""

_SCORE_SCHEMA = "doc_id bigint, score double"


@dataclass(frozen=True)
class SmoothingConfig:
    """Parameters for count quantisation and probability smoothing.

    Attributes:
        order: maximum n-gram length.
        base: ratio between successive quantisation thresholds, at least 1.2.
        prior_tokens, follower_weight: the lower-order estimate is weighted by a pseudo-count of ``prior_tokens``,
            plus ``follower_weight`` per distinct token that follows the context, as in Witten-Bell smoothing.
    """

    order: int = 2
    base: float = 1.5
    prior_tokens: float = 30.0
    follower_weight: float = 3.0

    def __post_init__(self) -> None:
        if self.order < 1 or self.base < 1.2 or self.prior_tokens <= 0:
            raise ValueError(
                "order and prior_tokens must be positive, and base at least 1.2"
            )

    @property
    def steps(self) -> np.ndarray:
        """The minimum count for each quantisation level, starting at level 1."""
        return np.unique(np.ceil(self.base ** np.arange(math.log(2**62, self.base))))

    def quantise(self, counts: np.ndarray) -> np.ndarray:
        """Return the quantisation level of each count."""
        return np.searchsorted(self.steps, counts, "right").astype(np.uint8)

    def log_probabilities(
        self, levels: np.ndarray, offsets: np.ndarray, stats: ModelStats
    ) -> np.ndarray:
        """Return the log10 probability of each text, given the levels of its ``HashedNGrams``."""
        estimated_counts = np.r_[0, np.sqrt(self.steps[:-1] * (self.steps[1:] - 1))]
        probabilities = (estimated_counts[levels[0]] + 0.5) / stats.smoothed_tokens
        priors = (
            self.prior_tokens + self.follower_weight * estimated_counts**stats.growth
        )
        ngram_levels = levels[0]
        for probed_levels in levels[1:]:
            # An n-gram cannot be more frequent than its prefix or suffix; this cap corrects most false positives.
            context_levels = np.roll(ngram_levels, 1)
            ngram_levels = np.minimum(
                probed_levels, np.minimum(ngram_levels, context_levels)
            )
            prior = priors[context_levels]
            probabilities = (estimated_counts[ngram_levels] + prior * probabilities) / (
                estimated_counts[context_levels] + prior
            )
        probabilities[offsets[:-1]] = 1
        return np.add.reduceat(np.log10(np.minimum(probabilities, 1)), offsets[:-1])


@dataclass(frozen=True)
class ModelStats:
    """Exact model statistics: training token count, vocabulary size, filter size and highest level."""

    tokens: int
    vocabulary: int
    filter_bytes: int
    top_level: int

    @property
    def smoothed_tokens(self) -> float:
        """The token count plus a pseudo-count of 0.5 for each vocabulary word and for the unknown token."""
        return self.tokens + 0.5 * (self.vocabulary + 1)

    @property
    def growth(self) -> float:
        """The Heaps' law exponent, such that ``vocabulary`` is approximately ``tokens ** growth``."""
        return math.log(self.vocabulary + 1, self.tokens + 2)


@dataclass(frozen=True)
class BloomModel:
    """A trained model. ``table`` has one row per ``shard`` with its filter ``bits``, ``words`` and their ``counts``."""

    table: DataFrame
    shards: int
    smoothing: SmoothingConfig
    totals: ModelStats


def _count_batch(batch: pa.RecordBatch, order: int, shards: int) -> Columns:
    """Count a batch's n-grams and pack them by shard. Unigram counts are flagged with a negative sign."""
    ngrams = HashedNGrams.of(batch["text"], order)
    token_keys, token_counts = np.unique(
        ngrams.keys[0, ngrams.token_slots], return_counts=True
    )
    other_keys, other_counts = np.unique(
        np.append(ngrams.keys[0, ngrams.offsets[:-1]], ngrams.keys[1:]),
        return_counts=True,
    )
    keys = np.concatenate([token_keys, other_keys])
    counts = np.concatenate([-token_counts, other_counts], dtype=np.int32)
    return pack_by_shard(get_shard_ids(keys, shards), keys=keys, counts=counts)


def _build_model_shard(
    shard: int, batches: Batches, smoothing: SmoothingConfig
) -> Iterator[Columns]:
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        batch_keys, batch_counts = unpack_columns(
            [batch], keys=np.int64, counts=np.int32
        )
        codes, keys = pd.factorize(np.concatenate([keys, batch_keys]))
        counts = np.bincount(codes, np.concatenate([counts, batch_counts])).astype(
            np.int64
        )
    levels = smoothing.quantise(np.abs(counts))
    is_token = counts < 0
    yield {
        "shard": [shard],
        "bits": [build_filter_shard(keys, levels, num_filter_words(int(levels.sum())))],
        "top_level": [int(levels.max())],
        "words": [keys[is_token]],
        "counts": [-counts[is_token]],
    }


def train_bloom_model(
    docs: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> BloomModel:
    """Count the n-grams of all rows, including duplicate rows, and insert them into a filter sized to fit."""
    texts = select_texts(docs)
    text_bytes = texts.selectExpr("coalesce(sum(length(text) + 1), 1)").first()[0]
    shards = math.ceil(smoothing.order * text_bytes / TEXT_BYTES_PER_SHARD)
    count_ngrams = partial(_count_batch, order=smoothing.order, shards=shards)
    counts_df = map_text_batches(
        texts,
        count_ngrams,
        "shard int, keys binary, counts binary",
        COUNTING_BATCH_BYTES,
    )
    schema = "shard int, bits binary, top_level int, words array<bigint>, counts array<bigint>"
    shards_df = stored(
        map_groups(
            counts_df, "shard", partial(_build_model_shard, smoothing=smoothing), schema
        )
    )
    token_count_expr = "sum(aggregate(counts, 0L, (sum, count) -> sum + count))"
    stats = shards_df.selectExpr(
        token_count_expr, "sum(size(counts))", "sum(length(bits))", "max(top_level)"
    ).first()
    return BloomModel(
        shards_df, shards, smoothing, ModelStats(*(value or 0 for value in stats))
    )


def _score_by_broadcast(texts: DataFrame, model: BloomModel) -> DataFrame:
    smoothing, stats = model.smoothing, model.totals
    bloom = BroadcastBloomFilter.send(model.table, model.shards, stats.filter_bytes)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        ngrams = HashedNGrams.of(batch["text"], smoothing.order)
        factorized = map(pd.factorize, ngrams.keys)
        levels = np.array(
            [
                bloom.levels(unique_keys, stats.top_level)[codes]
                for codes, unique_keys in factorized
            ]
        )
        return {
            "doc_id": batch["doc_id"],
            "score": smoothing.log_probabilities(levels, ngrams.offsets, stats),
        }

    scores = stored(map_text_batches(texts, score_batch, _SCORE_SCHEMA))
    bloom.release()
    return scores


def _assign_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate by ``doc_id`` and hash it to a ``block``. Return the DataFrame and the number of blocks."""
    doc_sizes = aggregate(
        texts, ["doc_id"], "max(length(text)) + 8 AS size", "count(*) AS copies"
    )
    text_bytes, has_duplicates = doc_sizes.selectExpr(
        "coalesce(sum(size), 1)", "max(copies) > 1"
    ).first()
    num_blocks = math.ceil(text_bytes / BLOCK_BYTES)
    deduped_df = (
        aggregate(texts, ["doc_id"], "max(text) AS text") if has_duplicates else texts
    )
    return (
        deduped_df.selectExpr(
            "*", f"CAST(pmod(xxhash64(doc_id), {num_blocks}) AS INT) AS block"
        ),
        num_blocks,
    )


def _score_by_join(texts: DataFrame, model: BloomModel) -> DataFrame:
    """Score texts against a partitioned filter.

    To avoid materializing the n-grams, each block computes them twice: to build requests and to read responses.
    """
    smoothing, stats = model.smoothing, model.totals
    bloom = PartitionedBloomFilter(
        model.shards, shards_per_part(model.shards, stats.filter_bytes)
    )

    def factorize_ngrams(
        docs: pa.RecordBatch,
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        # Row order is nondeterministic, so sort to give the n-grams the same codes in both passes.
        docs = docs.sort_by("doc_id")
        ngrams = HashedNGrams.of(docs["text"], smoothing.order)
        return docs["doc_id"], ngrams.offsets, *pd.factorize(ngrams.keys.ravel())

    def build_requests(block: int, batches: Batches) -> Iterator[Columns]:
        *_, keys = factorize_ngrams(pa.concat_batches(list(batches)))
        yield bloom.requests(block, keys)

    def score_block(block: int, batches: Batches) -> Iterator[Columns]:
        batch = pa.concat_batches(list(batches))
        doc_ids, offsets, codes, keys = factorize_ngrams(
            batch.filter(batch["text"].is_valid())
        )
        levels = bloom.levels(keys, batch.filter(batch["text"].is_null()))[
            codes
        ].reshape(smoothing.order, -1)
        yield {
            "doc_id": doc_ids,
            "score": smoothing.log_probabilities(levels, offsets, stats),
        }

    blocks_df, num_blocks = _assign_blocks(texts)
    requests = map_groups(blocks_df, "block", build_requests, REQUEST_SCHEMA)
    responses = stored(
        bloom.answers(requests, num_blocks, model.table, stats.top_level)
    )
    return stored(
        map_groups(
            blocks_df.unionByName(responses, allowMissingColumns=True),
            "block",
            score_block,
            _SCORE_SCHEMA,
        )
    )


def score_with_bloom_model(
    docs: DataFrame, model: BloomModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return each ``doc_id`` with the log10 probability of its text as ``score``.

    A null or empty text is scored as a single end-of-text token, and duplicate ids produce one row. See
    ``starloom.llm.corpus`` for other input handling. A model trained on an empty corpus gives every text
    probability 1.
    """
    if model.totals.filter_bytes > max_broadcast_bytes:
        return _score_by_join(select_texts(docs), model)
    return aggregate(
        _score_by_broadcast(select_texts(docs), model),
        ["doc_id"],
        "min(score) AS score",
    )


def _extract_token_keys(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ngrams = HashedNGrams.of(batch["text"], 1)
    token_indices = ngrams.token_slots
    return (
        ngrams.keys[0, token_indices],
        offsets_to_segment_ids(ngrams.offsets)[token_indices],
        np.diff(ngrams.offsets) - 1,
    )


def score_with_unigrams(docs: DataFrame, model: BloomModel) -> DataFrame:
    """Compute a unigram baseline for ``score_with_bloom_model`` from exact counts.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` and ``base_score``, which is the sum of
    ``log10((count + 0.5) / (tokens + 0.5 * (vocabulary + 1)))`` over the text's tokens.
    """
    counts = model.table.selectExpr("inline(arrays_zip(words, counts)) AS (key, count)")
    weight_sums = sum_gram_weights(
        select_texts(docs),
        _extract_token_keys,
        counts.selectExpr("*", "log10(2 * count + 1) AS weight"),
    )
    base_score = (
        f"weight + n_tokens * {math.log10(0.5 / model.totals.smoothed_tokens)!r}D"
    )
    return weight_sums.selectExpr(
        "doc_id", "n_tokens", "n_found AS n_known", f"{base_score} AS base_score"
    )
