"""NumPy helpers for ragged arrays, hashing and sorting."""

import numpy as np

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# The multipliers of the SplitMix64 finaliser.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sum_runs(values: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Sum the integers in each run, given the start indices. Faster than ``reduceat`` for short runs."""
    prefix_sums = sizes_to_offsets(values)
    return np.diff(prefix_sums.take(run_starts), append=prefix_sums[-1])


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    Keys are bit-packed with their indices where possible, since sorting those is several times faster.
    """
    index_bits = len(keys).bit_length()
    key_bits = int(keys.max(initial=0)).bit_length()
    if key_bits <= 8:
        return np.argsort(keys.astype(np.uint8, copy=False), kind="stable")
    if key_bits + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unsigned 64-bit hashes in ascending order, along with their original indices.

    The low bits of each hash are replaced by its index for sorting, which is several times faster than
    ``argsort``. A second sort handles the rare case where this leaves hashes out of order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order &= index_mask
    hashes = hashes.take(order := order.view(np.int64))
    if (hashes[1:] >= hashes[:-1]).all():
        return hashes, order
    corrected_order = np.argsort(hashes, kind="stable")
    return hashes.take(corrected_order), order.take(corrected_order)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, segment_ids: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open intervals and return their sorted starts and ends.

    Adjacent intervals are also merged unless their ``segment_ids`` differ. The ids must increase with position.
    """
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = (
        np.arange(len(starts)) == 0
        if segment_ids is None
        else changes(np.sort(segment_ids))
    )
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]
