"""Vectorized word splitting and word/n-gram hashing for text batches, without creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from starloom.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
)
from starloom.llm.batches import to_binary_array, get_binary_buffers

SPACE = ord(" ")


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITESPACE_SPLIT_TABLE = _build_translation_table(rb"[\x20\x09-\x0D]")
"""Splits on ASCII whitespace only, so punctuation remains part of a word."""

PUNCTUATION_SPLIT_TABLE = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
"""Splits text into runs of ASCII letters, digits and non-ASCII characters."""

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_MAX_SHORT_WORD_BYTES = 64
_TEXT_START, _TEXT_END = 1, 2


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts, with A-Z lowercased.

    Attributes:
        data: the concatenated normalized texts, each followed by a space.
        origins: the start offset of each text in ``data``.
        starts, ends: the start and end offsets of each word in ``data``.
        offsets: the word indices that delimit each text.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> WordBatch:
        """Split binary texts into words using ``WHITESPACE_SPLIT_TABLE`` or ``PUNCTUATION_SPLIT_TABLE``."""
        raw_bytes, text_offsets = get_binary_buffers(texts)
        # Pad with trailing spaces so that an 8-byte read from any position in a word stays in bounds.
        data = np.frombuffer(
            np.insert(raw_bytes, text_offsets[1:], SPACE)
            .tobytes()
            .translate(translation_table)
            + b" " * 8,
            np.uint8,
        )
        word_boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        word_starts = word_boundaries[::2].copy()
        text_starts = text_offsets + np.arange(len(text_offsets))
        return cls(
            data,
            text_starts,
            word_starts,
            word_boundaries[1::2].copy(),
            np.searchsorted(word_starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[self.data != SPACE], sizes_to_offsets(self.ends - self.starts)
        )

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return the concatenated words, each followed by one space, and their start offsets."""
        keep_mask = self.data != SPACE
        keep_mask[self.ends] = True
        return self.data[keep_mask].tobytes(), sizes_to_offsets(
            self.ends - self.starts + 1
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(
            (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * GOLDEN_RATIO
        )
        pending_indices = np.flatnonzero(sizes > 8)
        for byte_offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
            remaining_sizes = sizes[pending_indices] - byte_offset
            next_bytes = (
                uint64_view[self.starts[pending_indices] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_sizes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ next_bytes)
            pending_indices = pending_indices[remaining_sizes > 8]
        for word_index in pending_indices:
            hashes[word_index] = xxh64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


@dataclass(frozen=True)
class HashedNGrams:
    """Hashed word n-grams for a batch of texts. Each text has one slot per word, plus start and end markers.

    Attributes:
        keys: signed 64-bit hashes; row ``n - 1`` holds the n-gram ending at each slot, left-padded with start markers.
        offsets: the slot indices that delimit each text.
    """

    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, order: int, seeds: np.ndarray | None = None
    ) -> HashedNGrams:
        """Hash all n-grams up to ``order``. Texts with different 64-bit ``seeds`` share no keys."""
        words = WordBatch.split(texts, WHITESPACE_SPLIT_TABLE)
        offsets = sizes_to_offsets(words.counts + 2)
        start_slots = offsets[:-1]
        keys = np.empty((order, offsets[-1]), np.uint64)
        keys[0, start_slots], keys[0, offsets[1:] - 1] = _TEXT_START, _TEXT_END
        keys[
            0,
            np.arange(len(words.starts))
            + 2 * offsets_to_segment_ids(words.offsets)
            + 1,
        ] = words.hashes()
        keys[0] = mix64(
            keys[0]
            if seeds is None
            else keys[0] + np.repeat(seeds.view(np.uint64), np.diff(offsets))
        )
        for prefix_row in range(order - 1):
            prefix_hashes = np.roll(keys[prefix_row], 1)
            prefix_hashes[start_slots] = keys[prefix_row, start_slots]
            keys[prefix_row + 1] = mix64(prefix_hashes * GOLDEN_RATIO + keys[0])
        return cls(keys.view(np.int64), offsets)

    @property
    def token_slots(self) -> np.ndarray:
        """The indices of the slots that a model predicts, i.e. all except the start markers."""
        return np.delete(np.arange(self.offsets[-1]), self.offsets[:-1])
