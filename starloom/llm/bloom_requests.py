"""Query a Bloom filter that is too large to broadcast by shuffling the keys to its parts.

Each block of texts sends one request per part, containing its distinct keys as a packed array, and receives
one byte per key in the same order. A hot key is therefore looked up only once per block, and keys are never
shuffled as individual rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import changes, stable_argsort
from starloom.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    get_binary_buffers,
    pack_by_shard,
    map_partitions,
)
from starloom.llm.bloom import BloomFilter, get_shard_ids
from starloom.session import get_shuffle_partitions

REQUEST_SCHEMA = "block int, part int, keys binary"

BLOCKS_PER_LANE = 32
"""Each part is replicated across enough lanes (salt buckets) that a lane gets at most about this many blocks' keys."""


def _split_by_lane(batches: Batches) -> Batches:
    for batch in batches:
        for start, end in pairwise(
            [*np.flatnonzero(changes(batch["lane"].to_numpy())), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class PartitionedBloomFilter:
    """A sharded filter that is loaded one part at a time, each part being ``shards_per_part`` consecutive shards."""

    shards: int
    shards_per_part: int

    def _parts_of(self, keys: np.ndarray) -> np.ndarray:
        return get_shard_ids(keys, self.shards) // self.shards_per_part

    def requests(self, block: int, keys: np.ndarray) -> Columns:
        """Build the lookup requests for a block's keys, one ``REQUEST_SCHEMA`` row per part."""
        part_ids, packed_keys = pack_by_shard(self._parts_of(keys), keys=keys).values()
        return {
            "block": np.full(len(part_ids), block),
            "part": part_ids,
            "keys": packed_keys,
        }

    def _answer_lanes(self, batches: Batches, most: int) -> Iterator[Columns]:
        for _, lane_batches in groupby(
            _split_by_lane(batches), lambda batch: batch["lane"][0].as_py()
        ):
            bits_by_shard, bloom = {}, None
            for batch in lane_batches:
                shard_rows = batch.slice(0, batch["keys"].null_count)
                request_rows = batch.slice(batch["keys"].null_count)
                bits_by_shard.update(
                    zip(shard_rows["shard"].to_pylist(), shard_rows["bits"].to_pylist())
                )
                if request_rows.num_rows:
                    bloom = bloom or BloomFilter.of_shards(
                        *(
                            bits_by_shard.pop(i, None)
                            for i in range(self.shards_per_part)
                        )
                    )
                    data, offsets = get_binary_buffers(request_rows["keys"])
                    keys = data.view(np.int64)
                    levels = bloom.levels(
                        keys,
                        most,
                        get_shard_ids(keys, self.shards) % self.shards_per_part,
                    )
                    packed_levels = to_binary_array(levels, offsets // keys.itemsize)
                    yield {
                        "block": request_rows["block"],
                        "part": request_rows["part"],
                        "levels": packed_levels,
                    }

    def answers(
        self, requests: DataFrame, num_blocks: int, shards_df: DataFrame, most: int
    ) -> DataFrame:
        """Return ``block``, ``part`` and ``levels`` (capped at ``most``) for each request.

        ``shards_df`` provides the filter as ``shard`` and ``bits``. Within a lane, shards sort before requests,
        so a task keeps only one part in memory while it streams the requests.
        """
        num_lanes = math.ceil(
            num_blocks
            / (BLOCKS_PER_LANE * math.ceil(self.shards / self.shards_per_part))
        )
        first_lane_expr = f"shard DIV {self.shards_per_part} * {num_lanes}"
        replicated_shards = shards_df.selectExpr(
            f"explode(sequence(int({first_lane_expr}), int({first_lane_expr} + {num_lanes - 1}))) AS lane",
            f"shard % {self.shards_per_part} AS shard",
            "bits",
        )
        salted_requests = requests.selectExpr(
            "*", f"part * {num_lanes} + block % {num_lanes} AS lane"
        )
        combined_df = replicated_shards.unionByName(
            salted_requests, allowMissingColumns=True
        )
        partitioned_df = combined_df.repartitionById(
            get_shuffle_partitions(shards_df.sparkSession), "lane"
        )
        process_requests = partial(self._answer_lanes, most=most)
        return map_partitions(
            partitioned_df.sortWithinPartitions("lane", "block"),
            process_requests,
            "block int, part int, levels binary",
        )

    def levels(self, keys: np.ndarray, responses: pa.RecordBatch) -> np.ndarray:
        """Return the level of each key that a block passed to ``requests``, given its ``responses`` in any order."""
        levels = np.empty(len(keys), np.uint8)
        levels[stable_argsort(self._parts_of(keys))] = get_binary_buffers(
            responses.sort_by("part")["levels"]
        )[0]
        return levels
