"""Fixed-size memoization cache for expensive functions of short byte strings."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.arrays import mix64, sizes_to_offsets
from starloom.llm.batches import to_binary_array, get_binary_buffers

_WORDS_PER_VALUE = 3
MAX_VALUE_BYTES = 8 * _WORDS_PER_VALUE - 1

_VALID_BYTE_MASKS = (
    np.arange(MAX_VALUE_BYTES + 1) < np.arange(MAX_VALUE_BYTES + 1)[:, None]
)


def _encode_fixed_width(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as zero-padded 64-bit words ending in a length byte, and return a mask of those that fit."""
    data, offsets = get_binary_buffers(values)
    lengths = np.diff(offsets)
    encoded = sliding_window_view(
        np.pad(data, (0, MAX_VALUE_BYTES + 1)), MAX_VALUE_BYTES + 1
    )[offsets[:-1]]
    encoded *= _VALID_BYTE_MASKS.take(lengths, axis=0, mode="clip")
    encoded[:, -1] = lengths + 1
    return encoded.view(np.uint64), lengths <= MAX_VALUE_BYTES


def _decode_fixed_width(encoded: np.ndarray) -> pa.Array:
    encoded = np.ascontiguousarray(encoded).view(np.uint8)
    lengths = encoded[:, -1] - 1
    return to_binary_array(
        encoded[_VALID_BYTE_MASKS.take(lengths, axis=0)], sizes_to_offsets(lengths)
    )


class DirectMappedCache:
    """Applies a function to an array of byte strings, reusing cached results.

    Each argument hashes to a single slot and evicts any existing entry there. An entry is not cached if its
    argument or result is longer than ``MAX_VALUE_BYTES``.
    """

    def __init__(self, function: Callable[[bytes], bytes], slots: int):
        self._function = function
        self._table = np.zeros((slots, 2 * _WORDS_PER_VALUE), np.uint64)

    def __call__(self, arguments: pa.Array) -> pa.Array:
        keys, key_fits = _encode_fixed_width(arguments)
        slots = (
            mix64(mix64(mix64(keys[:, 0]) + keys[:, 1]) + keys[:, 2]) % len(self._table)
        ).view(np.int64)
        entries = self._table.take(slots, axis=0)
        is_hit = key_fits & (entries[:, :_WORDS_PER_VALUE] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        uncached_args = arguments.take(misses).to_numpy(zero_copy_only=False)
        computed = pa.array(list(map(self._function, uncached_args)), pa.binary())
        results, result_fits = _encode_fixed_width(computed)
        cacheable = key_fits[misses] & result_fits
        self._table[slots[misses[cacheable]]] = np.hstack(
            [keys[misses[cacheable]], results[cacheable]]
        )

        order = np.empty(len(arguments), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(arguments))
        return pa.concat_arrays(
            [
                _decode_fixed_width(entries.take(hits, axis=0)[:, _WORDS_PER_VALUE:]),
                computed,
            ]
        ).take(order)
