"""Partition a corpus so that all occurrences of any repeated byte window land in the same shard.

A window's *anchor* is its minimizer, the minimum hash of its fixed-length substrings, so equal windows have
equal anchors. A window whose anchor appears in no other document cannot be a cross-document duplicate and is
filtered out. The rest get a *route* (partition key) derived from their anchor, and consecutive windows with
the same route are shuffled as one *passage*. Windows are routed:

* by default, by the anchor's first occurrence, so that copied text is shuffled in long passages;
* if the anchor is very frequent, by the anchor itself, and each task deduplicates its passages;
* if the anchor's passages would still fill a shard, by the hash of each window.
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
from xxhash import xxh64_intdigest

from starloom.llm.arrays import (
    GOLDEN_RATIO,
    changes,
    merge_spans,
    mix64,
    stable_argsort,
)
from starloom.llm.batches import (
    Batches,
    Columns,
    get_binary_buffers,
    pack_by_shard,
    to_list_array,
    map_groups,
    map_partitions,
    map_text_batches,
    rebatch_by_text_size,
    unpack_columns,
)
from starloom.llm.corpus import stored
from starloom.operators.frames import aggregate

ANCHORS_PER_TASK = 1 << 20
ANCHOR_BATCH_BYTES = 1 << 20

COMMON_ANCHOR_MIN_DOCS = 1000
"""Frequency at which an anchor is routed by its own hash instead of by its first occurrence."""

PAGE_BYTES = 4096
"""Less frequent anchors share a route if they first occur in the same document page of this size."""

MAX_COMMON_ANCHORS = 1 << 19
"""Size limit for the broadcast list of hot anchors, which are too frequent even to be counted in a single task."""

SAMPLE_HITS = 16
MAX_PASSAGE_BYTES = 1024
MAX_CACHED_PASSAGES = 100_000

PASSAGE_SCHEMA = "shard bigint, doc_id bigint, start bigint, end bigint, passage binary"

# The two low bits of a route encode its routing strategy.
_BY_FIRST_PLACE, _BY_ANCHOR, _BY_WINDOW = range(3)
_RUN_DTYPES = {
    "keys": np.int64,
    "doc_ids": np.int64,
    "starts": np.int32,
    "sizes": np.uint8,
}
_RUN_SCHEMA = f"shard bigint, {', '.join(f'{name} binary' for name in _RUN_DTYPES)}"


@dataclass(frozen=True)
class AnchorSelector:
    """Computes anchors for sliding windows of ``window`` bytes, where ``window`` is at least 8."""

    window: int

    @property
    def anchor_bytes(self) -> int:
        """Length of the hashed substrings: about half a window, in whole machine words."""
        return 8 * max(self.window // 16, 1)

    @property
    def choices(self) -> int:
        """Number of hashed substrings per window. About half as many consecutive windows share an anchor."""
        return self.window - self.anchor_bytes + 1

    def runs(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor (low two bits zero), row, start and size of each run of up to 255 same-anchor windows."""
        data, offsets = get_binary_buffers(texts)
        anchors = self._anchors(np.pad(data, (0, self.window)))
        limits = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        is_run_start = changes(anchors)
        is_run_start[offsets] = is_run_start[limits] = is_run_start[::255] = True
        bounds = np.flatnonzero(is_run_start)
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(bounds, offsets))
        )
        valid = np.flatnonzero(bounds[:-1] < limits[rows])
        rows, starts = rows[valid], bounds[valid]
        return (
            mix64(anchors[starts]).view(np.int64) & ~3,
            rows,
            starts - offsets[rows],
            bounds[valid + 1] - starts,
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        word_hashes = (
            np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * GOLDEN_RATIO
        )
        word_hashes ^= word_hashes >> 29
        hashes = np.zeros(len(data) - self.anchor_bytes + 1, np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO
        covered = 1
        while covered < self.choices:
            step = min(covered, self.choices - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes


def _route_common_anchors(
    texts: DataFrame, selector: AnchorSelector, common: float, max_docs: float
) -> pd.Series:
    """Return the routing strategy for each anchor estimated to occur in at least ``common`` documents.

    Frequencies come from a sample. Sampling error affects only partitioning, never which duplicates are found.
    """

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        anchors, rows, _, _ = selector.runs(batch["text"])
        return {
            "anchor": pd.DataFrame({"anchor": anchors, "row": rows})
            .drop_duplicates()["anchor"]
            .to_numpy()
        }

    rate = min(SAMPLE_HITS / common, 1.0)
    sampled = map_text_batches(
        texts.sample(rate, seed=0), extract_anchors, "anchor bigint", ANCHOR_BATCH_BYTES
    )
    estimates = aggregate(
        sampled, ["anchor"], f"count(*) / {rate!r}D AS documents"
    ).where(f"documents >= {common}")
    top = (
        estimates.orderBy(estimates["documents"].desc())
        .limit(MAX_COMMON_ANCHORS)
        .toArrow()
    )
    return pd.Series(
        np.where(top["documents"].to_numpy() < max_docs, _BY_ANCHOR, _BY_WINDOW),
        top["anchor"].to_numpy(),
    )


def _min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(groups.max() + 1, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minimums, groups, values)
    return minimums


def _route_runs(
    shard: int, batches: Batches, tasks: int, common: int
) -> Iterator[Columns]:
    """Keep runs whose anchor occurs in multiple documents, replace the anchor with a route, and reshard by document."""
    keys, doc_ids, starts, sizes = unpack_columns(batches, **_RUN_DTYPES)
    key_codes, unique_keys = pd.factorize(keys)
    first_ids = _min_by_group(key_codes, doc_ids)
    in_first_doc = doc_ids == first_ids[key_codes]
    first_pages = (
        _min_by_group(key_codes[in_first_doc], starts[in_first_doc]) // PAGE_BYTES
    )
    routes = (
        mix64(first_ids.view(np.uint64)).view(np.int64) + first_pages << 2
        | _BY_FIRST_PLACE
    )
    routes = np.where(np.bincount(key_codes) < common, routes, unique_keys | _BY_ANCHOR)
    is_shared = unique_keys & 3 != _BY_FIRST_PLACE
    routes[is_shared] = unique_keys[is_shared]
    is_shared[key_codes[~in_first_doc]] = True
    idx = np.flatnonzero(is_shared[key_codes])
    doc_ids, doc_shards = (
        doc_ids[idx],
        mix64(doc_ids[idx].view(np.uint64)).view(np.int64) % tasks,
    )
    yield pack_by_shard(
        doc_shards,
        keys=routes[key_codes[idx]],
        doc_ids=doc_ids,
        starts=starts[idx],
        sizes=sizes[idx],
    )


def _merge_runs(shard: int, batches: Batches) -> Iterator[Columns]:
    """Merge each document's runs into maximal ranges of window starts that share a route."""
    routes, doc_ids, starts, sizes = unpack_columns(batches, **_RUN_DTYPES)
    (doc_codes, doc_ids), (route_codes, routes) = pd.factorize(doc_ids), pd.factorize(
        routes
    )
    pair_codes, pairs = pd.factorize(doc_codes * len(routes) + route_codes)
    starts, ends = merge_spans(
        pair_codes << 32 | starts, (pair_codes << 32 | starts) + sizes
    )
    doc_codes, route_codes = np.divmod(pairs[starts >> 32], len(routes))
    order = stable_argsort(doc_codes)
    offsets = np.searchsorted(doc_codes[order], np.arange(len(doc_ids) + 1))
    ranges = {
        "starts": starts & 0xFFFFFFFF,
        "ends": ends & 0xFFFFFFFF,
        "routes": routes[route_codes],
    }
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in ranges.items()
    }
    yield {
        "doc_id": doc_ids,
        "windows": np.bincount(doc_codes, ends - starts).astype(np.int64),
    } | list_columns


def _extract_passages(batches: Batches, window: int, shards: int) -> Iterator[Columns]:
    """Extract passages and assign their shards. If an earlier document emitted the same bytes, emit only the span."""
    first_doc_ids: dict[bytes, int] = {}
    for batch in rebatch_by_text_size(batches):
        rows = []
        columns = (
            batch[name].to_pylist()
            for name in ("doc_id", "text", "starts", "ends", "routes")
        )
        for doc_id, text, *ranges in zip(*columns):
            duplicate_spans = []
            for range_start, range_end, route in zip(*ranges):
                strategy = route & 3
                step = 1 if strategy == _BY_WINDOW else MAX_PASSAGE_BYTES
                for start in range(
                    range_start, min(range_end, len(text) - window + 1), step
                ):
                    passage = text[start : min(start + step, range_end) + window - 1]
                    if (
                        strategy != _BY_FIRST_PLACE
                        and first_doc_ids.setdefault(passage, doc_id) < doc_id
                    ):
                        duplicate_spans.append((start, start + len(passage)))
                    else:
                        shard = (
                            xxh64_intdigest(passage)
                            if strategy == _BY_WINDOW
                            else route >> 2
                        ) % shards
                        rows.append(
                            (shard, doc_id, start, start + len(passage), passage)
                        )
            if duplicate_spans:
                spans = zip(*merge_spans(*np.array(duplicate_spans).T))
                rows += [
                    (doc_id % shards, doc_id, start, end, None) for start, end in spans
                ]
            while len(first_doc_ids) > MAX_CACHED_PASSAGES:
                first_doc_ids.popitem()
        if rows:
            yield dict(
                zip(
                    ("shard", "doc_id", "start", "end", "passage"),
                    map(list, zip(*rows)),
                )
            )


def shard_passages(
    texts: DataFrame,
    window: int,
    shard_bytes: int,
    common: int = COMMON_ANCHOR_MIN_DOCS,
) -> DataFrame:
    """Partition the candidate duplicate windows of binary texts into shards of about ``shard_bytes``.

    Each row holds the ``passage`` at byte range ``[start, end)`` of a document. A null passage marks a known
    duplicate: the whole range is covered by passages that also occur in documents with smaller ids.
    """
    selector = AnchorSelector(window)
    num_runs = (
        2
        * texts.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
        / (selector.choices + 1)
    )
    tasks = math.ceil(num_runs / ANCHORS_PER_TASK) or 1
    hot_keys = _route_common_anchors(
        texts,
        selector,
        max(common, num_runs / MAX_COMMON_ANCHORS),
        shard_bytes / window,
    )
    hot_keys = texts.sparkSession.sparkContext.broadcast(hot_keys)

    def extract_runs(batch: pa.RecordBatch) -> Columns:
        keys, rows, starts, sizes = selector.runs(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()[rows]
        shard_keys = keys >> 2
        idx = hot_keys.value.index.get_indexer(keys)
        # Common anchors already have a route, so their runs do not need to be co-located.
        hot_runs = np.flatnonzero(idx >= 0)
        keys[hot_runs] |= hot_keys.value.to_numpy()[idx[hot_runs]]
        shard_keys[hot_runs] = mix64(doc_ids[hot_runs].view(np.uint64)).view(np.int64)
        starts = starts.astype(np.int32)
        sizes = sizes.astype(np.uint8)
        return pack_by_shard(
            shard_keys % tasks, keys=keys, doc_ids=doc_ids, starts=starts, sizes=sizes
        )

    runs = map_text_batches(texts, extract_runs, _RUN_SCHEMA, ANCHOR_BATCH_BYTES)
    routed_runs = map_groups(
        runs, "shard", partial(_route_runs, tasks=tasks, common=common), _RUN_SCHEMA
    )
    range_schema = "doc_id bigint, windows bigint, starts array<bigint>, ends array<bigint>, routes array<bigint>"
    ranges = stored(map_groups(routed_runs, "shard", _merge_runs, range_schema))
    passage_bytes = ranges.selectExpr(
        f"coalesce(sum(windows + {window - 1}L * size(starts)), 1)"
    ).first()[0]
    extract = partial(
        _extract_passages, window=window, shards=math.ceil(passage_bytes / shard_bytes)
    )
    return map_partitions(
        texts.join(ranges, "doc_id").sortWithinPartitions("doc_id"),
        extract,
        PASSAGE_SCHEMA,
    )
