"""Sharded Bloom filters over 64-bit hashes, built in parallel by Spark."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from starloom.llm.arrays import GOLDEN_RATIO, mix64, sizes_to_offsets, stable_argsort
from starloom.llm.batches import release_memory

BITS_PER_ENTRY = 16
"""Gives a false positive rate of about 0.5% with five bits set per entry, all in one 64-bit word."""

_BITS_SET, _MASK_COUNT = 5, 1 << 16
_MASKS = np.bitwise_or.reduce(
    np.uint64(1)
    << (mix64(np.arange(_BITS_SET * _MASK_COUNT, dtype=np.uint64)) >> 58).reshape(
        _BITS_SET, -1
    )
)
_MIN_PROBE_BATCH_SIZE = 2048

BROADCAST_PART_BYTES = 16 << 20


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each signed key, matching Spark's ``pmod(key, shards)``."""
    return keys % shards


def shards_per_part(shards: int, total_bytes: int) -> int:
    """How many consecutive shards of a filter make up about ``BROADCAST_PART_BYTES``."""
    return math.ceil(shards / (total_bytes // BROADCAST_PART_BYTES + 1))


def num_filter_words(num_entries: int) -> int:
    """Return the number of 64-bit words needed for a filter with ``num_entries`` entries."""
    return max(math.ceil(num_entries * BITS_PER_ENTRY / 64), 1)


def _get_bit_positions(
    keys: np.ndarray, levels: np.ndarray, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each level (rows) and key (columns)."""
    hashes = mix64(
        keys.view(np.uint64) + (levels.view(np.uint64)[:, None] + 1) * GOLDEN_RATIO
    )
    return (hashes >> 32).view(np.int64) * num_words >> 32, _MASKS[
        hashes.view(np.int64) & _MASK_COUNT - 1
    ]


def build_filter_shard(keys: np.ndarray, levels: np.ndarray, num_words: int) -> bytes:
    """Build a shard of ``num_words`` words, inserting each key at every level below its value in ``levels``."""
    bits = np.zeros(num_words, "<u8")
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(bits, *_get_bit_positions(keys, np.array([level]), num_words))
    return bits.tobytes()


@dataclass(frozen=True)
class BloomFilter:
    """Consecutive filter shards, stored as concatenated ``bits`` with the shard ``offsets`` in words."""

    bits: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shards(cls, *shards: bytes | None) -> BloomFilter:
        """Create a filter from ``build_filter_shard`` outputs, treating missing shards as empty."""
        shards = [bits or bytes(8) for bits in shards]
        return cls(
            np.frombuffer(b"".join(shards), "<u8"),
            sizes_to_offsets([len(bits) // 8 for bits in shards]),
        )

    def levels(
        self, keys: np.ndarray, most: int, shards: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return each key's level, capped at ``most``, by probing its shard until the first miss.

        False positives can overestimate a level, but it is never underestimated.
        """
        shards = np.broadcast_to(shards, keys.shape)
        starts = self.offsets[shards]
        sizes = np.diff(self.offsets)[shards]
        levels = np.zeros(len(keys), np.uint8)
        active = np.arange(len(keys))
        next_level = 0
        while len(active) and next_level < most:
            # Probe several levels at once when only a few keys remain active.
            probe_levels = np.arange(
                next_level,
                next_level := min(
                    next_level + _MIN_PROBE_BATCH_SIZE // len(active) + 1, most
                ),
            )
            word_indices, masks = _get_bit_positions(keys, probe_levels, sizes)
            hits = self.bits[starts + word_indices] & masks == masks
            hits = np.logical_and.accumulate(hits) if len(probe_levels) > 1 else hits
            levels[active] += hits.sum(axis=0, dtype=np.uint8)
            remaining = np.flatnonzero(hits[-1])
            keys = keys[remaining]
            starts = starts[remaining]
            sizes = sizes[remaining]
            active = active[remaining]
        return levels


@dataclass(frozen=True)
class BroadcastBloomFilter:
    """A filter replicated to every worker. It is broadcast in parts so that only one part is in flight at a time."""

    parts: list[Broadcast]
    shards: int
    shards_per_part: int

    @classmethod
    def send(
        cls, shards_df: DataFrame, shards: int, total_bytes: int
    ) -> BroadcastBloomFilter:
        """Broadcast a materialized DataFrame of ``shard`` and ``bits``. The caller must check its size first."""
        part_size = shards_per_part(shards, total_bytes)

        def collect_part(start: int) -> BloomFilter:
            release_memory()
            part_df = shards_df.filter(
                f"shard >= {start} AND shard < {start + part_size}"
            )
            # Collect through Arrow to avoid the many JVM-side copies made when pickling large values.
            bits_by_shard = dict(
                zip(*part_df.select("shard", "bits").toArrow().to_pydict().values())
            )
            return BloomFilter.of_shards(
                *map(bits_by_shard.get, range(start, start + part_size))
            )

        parts = [
            shards_df.sparkSession.sparkContext.broadcast(collect_part(start))
            for start in range(0, shards, part_size)
        ]
        release_memory()
        return cls(parts, shards, part_size)

    def levels(self, keys: np.ndarray, most: int) -> np.ndarray:
        """Route each key to its shard and return its level, as in ``BloomFilter.levels``."""
        part_ids, local_shard_ids = np.divmod(
            get_shard_ids(keys, self.shards), self.shards_per_part
        )
        levels = np.empty(len(keys), np.uint8)
        ends = np.cumsum(np.bincount(part_ids))
        for part, indices in zip(
            self.parts, np.split(stable_argsort(part_ids), ends[:-1])
        ):
            levels[indices] = part.value.levels(
                keys[indices], most, local_shard_ids[indices]
            )
        return levels

    def release(self) -> None:
        """Destroy the broadcast variables. Call only after all results that depend on them are materialized."""
        for part in self.parts:
            part.destroy()
