"""Near-duplicate detection with 64-bit SimHash fingerprints, joined on the anchors of a covering code.

The anchors are the codewords of the Hamming code of length 31, whose covering radius is 1. Each fingerprint
is *indexed* under the anchor that covers it, and *probes* every anchor within the covering radius plus the
threshold; by the triangle inequality this finds all its neighbours (Afrati et al., "Anchor-Points
Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

The code is applied to each half of the fingerprint separately, with the threshold split between them:
fingerprints within 4 bits differ in at most 2 bits of the low half or at most 1 bit of the high half. This
takes 172 probes on average, whereas a code over all 64 bits with as many anchors would take thousands.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from starloom.llm.arrays import (
    changes,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from starloom.llm.batches import Batches, Columns, map_partitions, map_text_batches
from starloom.llm.corpus import (
    stored,
    materialize_with_count,
    select_texts,
    exclude_documents,
)
from starloom.llm.words import WHITESPACE_SPLIT_TABLE, WordBatch
from starloom.operators.frames import aggregate
from starloom.operators.graphs import connected_components
from starloom.operators.skew import lookup_join

SHINGLE_SEED = 42
CODE_LENGTH, COVERING_RADIUS = 31, 1

TILE_SIZE = 256
"""Indexed fingerprints compared at once. Skewed anchors are salted into tiles of about this size; each is probed."""

SHINGLES_PER_BATCH = 1 << 14
VISITS_PER_BATCH = 1 << 19
FINGERPRINTS_PER_TASK = 10_000


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    words = WordBatch.split(batch["text"], WHITESPACE_SPLIT_TABLE)
    joined, offsets = words.joined()
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    rows = offsets_to_segment_ids(sizes_to_offsets(counts))
    first_words = concat_ranges(words.offsets[:-1], counts)
    starts = offsets[first_words]
    ends = offsets[np.minimum(first_words + shingle_words, words.offsets[rows + 1])] - 1
    bit_counts = np.zeros((batch.num_rows, 64), np.int64)
    for chunk_start in range(0, len(rows), SHINGLES_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + SHINGLES_PER_BATCH)
        spans, row_starts = zip(
            starts[chunk].tolist(), ends[chunk].tolist()
        ), np.flatnonzero(changes(rows[chunk]))
        hashes = np.array(
            [xxh64_intdigest(joined[start:end], SHINGLE_SEED) for start, end in spans],
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        bit_counts[rows[chunk][row_starts]] += [
            x.sum(axis=0, dtype=np.uint16) for x in np.split(bits, row_starts[1:])
        ]
    return {
        "doc_id": batch["doc_id"],
        "fingerprint": np.packbits(bit_counts > counts[:, None] // 2).view("<i8"),
    }


def compute_simhash_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, whose bits are those set in over half of the shingles' XXH64 hashes.

    A text with fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    fingerprint_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    return map_text_batches(
        select_texts(docs), fingerprint_fn, "doc_id bigint, fingerprint bigint"
    )


def _compute_syndromes(points: np.ndarray) -> np.ndarray:
    """Return the 1-based position of the bit where each point differs from its anchor, or 0 if it is an anchor."""
    syndromes = np.zeros(len(points), np.int64)
    for bit in range(CODE_LENGTH):
        syndromes ^= (points >> bit & 1) * (bit + 1)
    return syndromes


@cache
def _enumerate_bit_flips(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all XOR masks that flip up to ``radius`` bits, and the offsets that group them by syndrome."""
    flips = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(CODE_LENGTH), count)
    )
    masks = np.array([sum(1 << bit for bit in bits) for bits in flips])
    syndromes = _compute_syndromes(masks)
    return masks[np.argsort(syndromes)], sizes_to_offsets(
        np.bincount(syndromes, minlength=CODE_LENGTH + 1)
    )


def find_anchors_within(
    points: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors within ``radius`` bits of each 31-bit point as a flat array, and the count per point."""
    masks, offsets = _enumerate_bit_flips(radius)
    syndromes = _compute_syndromes(points)
    counts = np.diff(offsets)[syndromes]
    return (
        np.repeat(points, counts) ^ masks[concat_ranges(offsets[syndromes], counts)],
        counts,
    )


def _explode_by_anchor(fingerprints: DataFrame, thresholds: list[int]) -> DataFrame:
    """Pair each ``fingerprint`` with every ``anchor`` within the covering radius plus the threshold of each half."""

    def replicate(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for half, threshold in enumerate(thresholds):
                radius = COVERING_RADIUS + threshold
                num_probes = (
                    batch.num_rows
                    * len(_enumerate_bit_flips(radius)[0])
                    // (CODE_LENGTH + 1)
                )
                for values in np.array_split(
                    batch["fingerprint"].to_numpy(), num_probes // VISITS_PER_BATCH + 1
                ):
                    anchors, counts = find_anchors_within(
                        values >> 32 * half & (1 << CODE_LENGTH) - 1, radius
                    )
                    yield {
                        "anchor": anchors | half << CODE_LENGTH,
                        "fingerprint": np.repeat(values, counts),
                    }

    return map_partitions(fingerprints, replicate, "anchor bigint, fingerprint bigint")


def _build_spanning_edges(batch: pa.RecordBatch) -> Columns:
    """Reduce a batch's matches to a spanning forest: at most one edge per fingerprint, with the same connectivity."""
    matches = batch["matches"]
    sources = np.repeat(
        batch["fingerprint"].to_numpy(), matches.value_lengths().to_numpy()
    )
    nodes, edges = np.unique(
        np.concatenate([sources, matches.flatten().to_numpy()]), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    return {"fingerprint": nodes[is_non_root], "neighbour": nodes[roots[is_non_root]]}


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``(fingerprint, neighbour)`` edges with the same connectivity as all pairs within ``max_distance`` bits.

    The fingerprints must be distinct. A dense cluster yields about one edge per member rather than one per pair.
    """
    thresholds = [
        threshold
        for threshold in (max_distance // 2, (max_distance - 1) // 2)
        if threshold >= 0
    ]
    indexed = stored(_explode_by_anchor(fingerprints, [0] * len(thresholds)))
    tile_counts = aggregate(
        indexed, ["anchor"], f"ceil(count(*) / {tile_size}) AS tiles"
    )
    skewed_anchors = stored(tile_counts.filter("tiles > 1"))
    tiles = aggregate(
        lookup_join(indexed, skewed_anchors, "anchor", "left"),
        ["anchor", "pmod(xxhash64(fingerprint), coalesce(tiles, 1)) AS tile"],
        "collect_list(fingerprint) AS residents",
    )
    probes = lookup_join(
        _explode_by_anchor(fingerprints, thresholds), skewed_anchors, "anchor", "left"
    )
    tile_probes = probes.selectExpr(
        "anchor", "fingerprint", "explode(sequence(0, coalesce(tiles, 1) - 1)) AS tile"
    )
    is_near = f"resident -> resident < fingerprint AND bit_count(resident ^ fingerprint) <= {max_distance}"
    # Force a sort-merge join: Spark estimates the probes to be as small as the fingerprints and would broadcast them.
    joined = tile_probes.join(tiles.hint("merge"), ["anchor", "tile"])
    matched = joined.selectExpr(
        "fingerprint", f"filter(residents, {is_near}) AS matches"
    ).filter("size(matches) > 0")
    # A retried task may pick different edges, so materialize them to keep shuffles from mixing two attempts' output.
    return stored(
        map_partitions(
            matched,
            partial(map, _build_spanning_edges),
            "fingerprint bigint, neighbour bigint",
        )
    )


def with_component_id(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to rows of ``doc_id`` and ``fingerprint``."""
    if max_distance < 0:
        raise ValueError("max_distance cannot be negative")
    groups, count = materialize_with_count(
        aggregate(fingerprints, ["fingerprint"], "min(doc_id) AS first_id")
    )
    # The table is tiny compared with the probes it explodes into, so its size is a poor guide to the partition count.
    distinct = groups.select("fingerprint").repartition(
        count // FINGERPRINTS_PER_TASK + 1
    )
    roots = connected_components(
        find_fingerprint_edges(distinct, max_distance, tile_size),
        "fingerprint",
        "neighbour",
    )
    with_roots = groups.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = stored(
        with_roots.selectExpr(
            "fingerprint", "first_id", "coalesce(root, fingerprint) AS root"
        )
    )
    labels = lookup_join(
        with_roots,
        aggregate(with_roots, ["root"], "min(first_id) AS component_id"),
        "root",
    )
    return lookup_join(
        fingerprints, labels.select("fingerprint", "component_id"), "fingerprint"
    )


def find_simhash_components(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, with no false negatives,
    and each component is identified by its smallest id. Fingerprints are deduplicated before the search. Null
    texts and texts with no words have fingerprint 0 and match accordingly, and duplicate rows all get the same
    result. See ``starloom.llm.corpus`` for the other input conventions.
    """
    components = with_component_id(
        stored(compute_simhash_fingerprints(docs, shingle_words)), max_distance
    )
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the rows with the smallest id in their component. Duplicate rows are kept or dropped together."""
    components = find_simhash_components(docs, shingle_words, max_distance)
    return exclude_documents(docs, components.filter("doc_id != component_id"))
