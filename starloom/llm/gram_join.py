"""Join each document's n-grams to a sharded table of n-gram weights and sum the weights per document.

N-gram keys are heavily skewed, so the most frequent table entries are broadcast and resolved map-side.
The remaining n-grams are shuffled to the table's shards only if they pass a Bloom filter of its keys.
Both broadcasts are bounded in size and do not affect the sums.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from starloom.llm.arrays import sizes_to_offsets, stable_argsort
from starloom.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_groups,
    map_text_batches,
)
from starloom.llm.bloom import (
    BroadcastBloomFilter,
    build_filter_shard,
    num_filter_words,
)
from starloom.llm.corpus import stored
from starloom.operators.frames import aggregate

MAX_HOT_GRAMS = 1 << 20
"""Maximum number of broadcast entries, at 16 bytes each."""

MAX_FILTER_BYTES = 32 << 20
KEYS_PER_FILTER_SHARD = 1 << 19

_WEIGHT_UNITS = 1 << 32
"""Fixed-point scale factor. Weights are summed as integers so that the result does not depend on row order."""

NgramExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]
"""Returns the lookup keys for a batch of texts, the row index of each key, and the token count of each row."""

# Log-scale bucket of an entry's count. Key-based jitter spreads out ties to allow a fine-grained cutoff.
_FREQUENCY_BUCKET_EXPR = "CAST(16 * log2(count + pmod(key, 1024) / 1024) AS INT)"


def _split_hot_keys(
    weights: DataFrame, max_hot_keys: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the hot entries (the most frequent third, up to ``max_hot_keys``), the cold entries and the cold count."""
    histogram = sorted(
        aggregate(weights, [_FREQUENCY_BUCKET_EXPR], "count(*)").collect(), reverse=True
    )
    total_count = sum(size for _, size in histogram)
    hot_count, min_hot_bucket = 0, 1 << 30
    for bucket, size in histogram:
        if hot_count + size > min(total_count // 3, max_hot_keys):
            break
        hot_count = hot_count + size
        min_hot_bucket = bucket
    return (
        weights.where(f"{_FREQUENCY_BUCKET_EXPR} >= {min_hot_bucket}"),
        weights.where(f"{_FREQUENCY_BUCKET_EXPR} < {min_hot_bucket}"),
        total_count - hot_count,
    )


def _broadcast_hot_weights(hot_entries: DataFrame) -> Broadcast:
    """Broadcast a pandas index of the keys together with their weights."""
    table = hot_entries.select("key", "weight").toArrow()
    return hot_entries.sparkSession.sparkContext.broadcast(
        (pd.Index(table["key"].to_numpy()), table["weight"].to_numpy())
    )


def _build_key_filter(entries: DataFrame, key_count: int) -> BroadcastBloomFilter:
    """Build a Bloom filter of the keys. Its size is capped, so the false positive rate rises for large key sets."""
    num_shards = math.ceil(key_count / KEYS_PER_FILTER_SHARD) or 1
    words_per_shard = max(
        min(num_filter_words(key_count), MAX_FILTER_BYTES // 8) // num_shards, 1
    )

    def build_shard(shard: int, batches: Batches) -> Iterator[Columns]:
        keys = np.concatenate([batch["key"].to_numpy() for batch in batches])
        yield {
            "shard": [shard],
            "bits": [
                build_filter_shard(keys, np.ones(len(keys), np.uint8), words_per_shard)
            ],
        }

    sharded_keys = entries.selectExpr(f"pmod(key, {num_shards}) AS shard", "key")
    filter_shards = map_groups(
        sharded_keys, "shard", build_shard, "shard int, bits binary"
    )
    return BroadcastBloomFilter.send(
        stored(filter_shards), num_shards, 8 * words_per_shard * num_shards
    )


def sum_gram_weights(
    texts: DataFrame,
    extract_ngrams: NgramExtractor,
    weights: DataFrame,
    max_hot_keys: int = MAX_HOT_GRAMS,
) -> DataFrame:
    """Return ``n_tokens``, the number of matched n-grams (``n_found``) and their total ``weight`` per ``doc_id``.

    ``weights`` is a materialized table with one row per ``key``, holding its ``weight`` and a positive frequency
    ``count``. Rows with the same id are averaged into one row.
    """
    hot_entries, cold_entries, cold_count = _split_hot_keys(weights, max_hot_keys)
    hot_lookup = _broadcast_hot_weights(hot_entries)
    cold_filter = _build_key_filter(cold_entries, cold_count)

    def resolve_hot_keys(batch: pa.RecordBatch) -> Columns:
        (hot_keys, hot_weights), (keys, rows, n_tokens) = (
            hot_lookup.value,
            extract_ngrams(batch),
        )
        hot_indices = hot_keys.get_indexer(keys)
        hits = np.flatnonzero(hot_indices >= 0)
        misses = np.flatnonzero(hot_indices < 0)
        candidates = misses.compress(cold_filter.levels(keys[misses], 1))
        candidates = candidates[stable_argsort(rows[candidates])]
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": n_tokens,
            "n_found": np.bincount(rows[hits], minlength=batch.num_rows),
            "weight": np.bincount(
                rows[hits], hot_weights[hot_indices[hits]], batch.num_rows
            ),
            "keys": to_list_array(
                keys[candidates],
                sizes_to_offsets(
                    np.bincount(rows[candidates], minlength=batch.num_rows)
                ),
            ),
        }

    schema = "doc_id bigint, n_tokens bigint, n_found bigint, weight double, keys array<bigint>"
    # Carry each document's map-side totals on an extra first row, whose synthetic join key only serves to avoid skew.
    requests = (
        map_text_batches(texts, resolve_hot_keys, schema)
        .selectExpr(
            "*", "posexplode(concat(array(xxhash64(doc_id)), keys)) AS (place, key)"
        )
        .selectExpr(
            "doc_id",
            "key",
            "if(place = 0, struct(n_tokens, n_found, weight), NULL) AS settled",
        )
    )
    joined = requests.join(cold_entries.select("key", "weight"), "key", "left")
    return aggregate(
        joined.where("settled IS NOT NULL OR weight IS NOT NULL"),
        ["doc_id"],
        "sum(settled.n_tokens) div count(settled) AS n_tokens",
        "sum(coalesce(settled.n_found, nvl2(weight, 1, 0))) div count(settled) AS n_found",
        f"sum(CAST(rint(coalesce(settled.weight, weight) * {_WEIGHT_UNITS}D) AS BIGINT))"
        f" / {_WEIGHT_UNITS}D / count(settled) AS weight",
    )
