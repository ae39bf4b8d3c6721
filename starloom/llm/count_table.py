"""A compact table of counts by 64-bit key, with a lookup join for blocks of texts.

The table has one row per shard (a key range) and is bucketed so that joins do not shuffle it. The most frequent
entries are broadcast. For its remaining distinct keys, a block sends one batched request to each shard and
receives the counts in the same order. This avoids both key skew and the overhead of one row per key.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from starloom.llm.arrays import changes, sum_runs, sort_hashes, stable_argsort
from starloom.llm.batches import (
    Batches,
    Columns,
    repartition_round_robin,
    map_cogroups,
    map_groups,
)
from starloom.llm.corpus import freeing_shuffles
from starloom.storage.scratch import new_scratch_path, scratch_scope

MAX_HOT_KEYS = 1 << 20
"""The most frequent third of the entries is broadcast, up to this limit."""

KEYS_PER_LOOKUP = 1 << 22
"""Shards expected to serve more keys than this are replicated, and requests are spread across the replicas."""

_MATRIX_HEADER = struct.Struct("<BHI")

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]
"""Returns the unsigned keys of a block's rows, as an array of any shape that may contain duplicates."""

Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Takes all keys of a block and returns one column of counts per distinct key, plus each key's column index."""


def _downcast(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values, np.min_scalar_type(values.max(initial=0)))


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix of non-negative integers, splitting it into byte planes so that zero bytes are contiguous."""
    matrix = _downcast(matrix)
    planes = matrix.reshape(-1, 1).view(np.uint8).T.copy()
    return _MATRIX_HEADER.pack(matrix.itemsize, *matrix.shape) + pa.compress(
        planes.ravel(), "zstd", asbytes=True
    )


def decompress_matrix(data: bytes) -> np.ndarray:
    """Decode the output of ``compress_matrix`` into the narrowest unsigned dtype that fits the values."""
    itemsize, num_rows, num_columns = _MATRIX_HEADER.unpack_from(data)
    planes = pa.decompress(
        memoryview(data)[_MATRIX_HEADER.size :],
        itemsize * num_rows * num_columns,
        "zstd",
    )
    planes = np.frombuffer(planes, np.uint8).reshape(itemsize, num_rows * num_columns)
    return np.stack(planes, axis=1).view(f"u{itemsize}").reshape(num_rows, num_columns)


def iter_shard_slices(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Range-partition sorted unsigned keys and yield ``(shard, slice)`` for each non-empty shard."""
    starts = np.searchsorted(
        keys, np.arange(shards, dtype=np.uint64) * np.uint64((2**64 - 1) // shards)
    )
    spans = enumerate(pairwise([*starts.tolist(), len(keys)]))
    return ((shard, slice(start, end)) for shard, (start, end) in spans if start < end)


@dataclass(frozen=True)
class KeyCounts:
    """Distinct unsigned ``keys`` in ascending order, with one column of ``counts`` per key."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def summed(cls, keys: np.ndarray, counts: Iterable[np.ndarray]) -> KeyCounts:
        """Sum the counts by key. The keys do not need to be sorted."""
        keys, order = sort_hashes(keys)
        run_starts = np.flatnonzero(changes(keys))
        return cls(
            keys[run_starts],
            np.stack(
                [_downcast(sum_runs(row.take(order), run_starts)) for row in counts]
            ),
        )

    @classmethod
    def unpack(cls, keys: bytes, counts: bytes) -> KeyCounts:
        """Deserialize entries produced by ``pack``."""
        return cls(
            np.cumsum(decompress_matrix(keys)[0], dtype=np.uint64),
            decompress_matrix(counts),
        )

    def pack(self, selection: slice | np.ndarray) -> tuple[bytes, bytes]:
        """Serialize the selected entries as compressed, delta-encoded keys and compressed counts."""
        return compress_matrix(
            np.diff(self.keys[selection], prepend=np.uint64(0))[None]
        ), compress_matrix(self.counts[:, selection])

    def __reduce__(self) -> tuple:
        """Pickle in compressed form, because a broadcast uses disk space on every executor."""
        return KeyCounts.unpack, self.pack(slice(None))

    def pieces(self, shards: int) -> list[tuple[int, bytes, bytes]]:
        """Split the entries into serialized ``(shard, keys, counts)`` rows for ``CountTable.store``."""
        return [
            (shard, *self.pack(span))
            for shard, span in iter_shard_slices(self.keys, shards)
        ]

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that are present and their indices, which are only valid where the mask is set."""
        indices = np.searchsorted(self.keys, keys)
        return (
            self.keys.take(indices, mode="clip") == keys
            if len(self.keys)
            else np.zeros(len(keys), bool)
        ), indices

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that are present and their counts, with zeros for missing keys."""
        found, indices = self.locate(keys)
        if not found.any():
            return found, np.zeros((len(self.counts), len(keys)), np.uint8)
        return found, self.counts.take(indices, axis=1, mode="clip") * found


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    sorted_keys, order = sort_hashes(keys.ravel())
    is_run_start = changes(sorted_keys)
    inverse = np.empty(keys.size, np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return sorted_keys.compress(is_run_start), inverse.reshape(keys.shape).astype(
        np.intp
    )


def _concat_packed_rows(rows: pa.Table, counters: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack and concatenate the ``keys`` and ``counts`` of zero or more rows."""
    parts = [KeyCounts(np.zeros(0, np.uint64), np.zeros((counters, 0), np.uint8))]
    parts += map(KeyCounts.unpack, rows["keys"].to_pylist(), rows["counts"].to_pylist())
    return np.concatenate([part.keys for part in parts]), np.hstack(
        [part.counts for part in parts]
    )


def _sum_shard(
    shard: int, batches: Batches, counters: int, most_hot: int
) -> Iterator[Columns]:
    entries = KeyCounts.summed(
        *_concat_packed_rows(pa.Table.from_batches(batches), counters)
    )
    is_hot = np.zeros(len(entries.keys), bool)
    is_hot[
        stable_argsort(entries.counts.max(axis=0))[::-1][
            : min(len(is_hot) // 3, most_hot)
        ]
    ] = True
    values = shard, *entries.pack(~is_hot), *entries.pack(is_hot)
    yield {
        name: [value]
        for name, value in zip(
            ("shard", "keys", "counts", "hot_keys", "hot_counts"), values
        )
    }


def _lookup_counts(requests: pa.Table, shard: pa.Table, counters: int) -> Columns:
    entries = KeyCounts(*_concat_packed_rows(shard, counters))
    results = (
        entries.find(np.frombuffer(keys.as_py(), np.uint64))
        for keys in requests["keys"]
    )
    return {
        "block": requests["block"].to_numpy(),
        "counts": [compress_matrix(counts) for _, counts in results],
    }


@dataclass(frozen=True)
class CountTable:
    """A table of ``counters`` counts per key, split into broadcast ``hot`` entries and sharded cold ``rows``."""

    rows: DataFrame
    hot: Broadcast
    shards: int
    counters: int

    @classmethod
    def store(
        cls, spark: SparkSession, parts: Iterable[DataFrame], shards: int, counters: int
    ) -> CountTable:
        """Aggregate ``KeyCounts.pieces`` rows from one or more parts into a scratch table.

        A shard must not span multiple parts. Parts are processed sequentially, and any scratch data created
        to produce them is deleted at the end.
        """
        sum_shard = partial(
            _sum_shard, counters=counters, most_hot=MAX_HOT_KEYS // shards
        )
        table_schema = (
            "shard int, keys binary, counts binary, hot_keys binary, hot_counts binary"
        )
        # Bucketing requires a named table. Dropping it keeps the files, and DataFrames read from it stay valid.
        table_name = f"starloom_counts_{uuid4().hex}"
        path = new_scratch_path(spark, "counts")
        num_buckets = min(
            shards, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        try:
            with scratch_scope(spark), freeing_shuffles(spark):
                for part in parts:
                    writer = map_groups(
                        part, "shard", sum_shard, table_schema
                    ).write.bucketBy(num_buckets, "shard")
                    writer.saveAsTable(
                        table_name, "parquet", "append", path=path, compression="none"
                    )
            rows = spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        hot = (
            rows.selectExpr("shard", "hot_keys AS keys", "hot_counts AS counts")
            .toArrow()
            .sort_by("shard")
        )
        hot = spark.sparkContext.broadcast(
            KeyCounts(*_concat_packed_rows(hot, counters))
        )
        return cls(rows.select("shard", "keys", "counts"), hot, shards, counters)

    def _answers(self, requests: DataFrame, expected_keys: int) -> DataFrame:
        """Return the ``counts`` for each (``block``, ``shard``) request; a shard's replicas have consecutive ids."""
        rows, counters = self.rows, self.counters
        if (replicas := math.ceil(expected_keys / (self.shards * KEYS_PER_LOOKUP))) > 1:
            replica_ids_expr = f"explode(sequence(shard * {replicas}, shard * {replicas} + {replicas - 1})) AS shard"
            rows = rows.selectExpr(replica_ids_expr, "keys", "counts")
            requests = requests.selectExpr(
                f"shard * {replicas} + block % {replicas} AS shard", "block", "keys"
            )

        def serve_requests(
            shard_id: int, shard_requests: pa.Table, shard: pa.Table
        ) -> Iterator[Columns]:
            if shard_requests.num_rows:
                yield {
                    "shard": np.full(shard_requests.num_rows, shard_id)
                } | _lookup_counts(shard_requests, shard, counters)

        return map_cogroups(
            requests,
            rows,
            "shard",
            serve_requests,
            "block int, shard int, counts binary",
        )

    def join(
        self,
        blocks: DataFrame,
        extract_keys: KeyExtractor,
        expected_keys: int,
        transform_block: Callable[[pa.RecordBatch, Lookup], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``transform_block`` to the rows of each ``block``, passing it a lookup for the counts of their keys.

        Each task holds one block in memory at a time. ``expected_keys`` estimates the total number of keys
        across all blocks and only affects lookup parallelism.
        """
        hot, shards = self.hot, self.shards

        def build_requests(block: int, batches: Batches) -> Iterator[Columns]:
            keys = np.sort(extract_keys(pa.concat_batches(list(batches))), axis=None)
            keys = keys.compress(changes(keys))
            keys = keys.compress(~hot.value.locate(keys)[0])
            keys_by_shard = {
                shard: keys[span].tobytes()
                for shard, span in iter_shard_slices(keys, shards)
            }
            yield {
                "shard": list(keys_by_shard),
                "block": [block] * len(keys_by_shard),
                "keys": list(keys_by_shard.values()),
            }

        def process_block(
            _: int, rows: pa.Table, responses: pa.Table
        ) -> Iterator[Columns]:
            def look_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                distinct_keys, column_indices = _factorize_keys(keys)
                is_hot, counts = hot.value.find(distinct_keys)
                if len(cold_indices := np.flatnonzero(~is_hot)):
                    cold_counts = np.hstack(
                        [
                            decompress_matrix(data)
                            for data in responses.sort_by("shard")["counts"].to_pylist()
                        ]
                    )
                    counts = counts.astype(
                        np.result_type(counts, cold_counts), copy=False
                    )
                    for row, values in zip(counts, cold_counts):
                        row[cold_indices] = values
                return counts, column_indices

            yield transform_block(pa.concat_batches(rows.to_batches()), look_up)

        responses = self._answers(
            map_groups(
                blocks, "block", build_requests, "shard int, block int, keys binary"
            ),
            expected_keys,
        )
        return map_cogroups(
            repartition_round_robin(blocks, "block"),
            repartition_round_robin(responses, "block"),
            "block",
            process_block,
            schema,
        )
