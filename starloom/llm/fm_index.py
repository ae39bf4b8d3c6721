"""An FM-index over the word ids of one shard, with all operations vectorized across patterns or rows."""

import numpy as np

from starloom.llm.arrays import changes, sizes_to_offsets, stable_argsort


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._set_before = sizes_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._words[places >> 6] >> (places & 63).view(np.uint64) & 1).astype(
            bool
        )

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position in ``places``."""
        word_indices = places >> 6
        low_bits_mask = (np.uint64(1) << (places & 63).view(np.uint64)) - np.uint64(1)
        return self._set_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree over symbols in ``[0, alphabet_size)``, stored as one bit vector per level."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            is_set = symbols & 1 << level != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((RankBitVector(is_set), len(left)))
            symbols = np.concatenate([left, right])
        run_starts = np.flatnonzero(changes(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position in ``places``. Every symbol must occur in the sequence."""
        for level, (bits, num_zeros) in enumerate(self._levels):
            ones_before = bits.rank(places)
            places = np.where(
                symbols >> level & 1, num_zeros + ones_before, places - ones_before
            )
        return places - self._leaf_starts[symbols]

    def read(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position in ``places`` and its rank at that position."""
        symbols = np.zeros(len(places), np.int64)
        for level, (bits, num_zeros) in enumerate(self._levels):
            ones_before = bits.rank(places)
            is_set = bits[places]
            symbols[is_set] |= 1 << level
            places = np.where(is_set, num_zeros + ones_before, places - ones_before)
        return symbols, places - self._leaf_starts[symbols]


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied at each step."""
    suffixes = np.arange(len(text))
    ranks = text.astype(np.int64)
    tied, prefix_length = np.arange(len(text)), 1
    while len(tied):
        starts = suffixes[tied]
        keys = ranks[starts] * (ranks.max() + 1) + ranks.take(
            starts + prefix_length, mode="clip"
        )
        order = stable_argsort(keys)
        is_run_start = changes(keys[order])
        suffixes[tied] = starts = starts[order]
        ranks[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.roll(is_run_start, -1)))
        prefix_length = 2 * prefix_length
    return suffixes


class FmIndex:
    """Counts and locates patterns in a text of dense symbol ids that ends with a unique 0 sentinel.

    Stores the Burrows-Wheeler transform in a wavelet tree, and a suffix array sampled at every
    ``sample_rate``-th text position.
    """

    def __init__(self, text: np.ndarray, sample_rate: int = 16):
        suffixes = _build_suffix_array(text)
        symbol_counts = np.bincount(text)
        is_sampled = suffixes % sample_rate == 0
        self._smaller = sizes_to_offsets(symbol_counts)
        self._transform = WaveletTree(text[suffixes - 1], len(symbol_counts))
        self._sampled = RankBitVector(is_sampled)
        self._positions = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each pattern ``symbols[end - length:end]``. Negative symbols never match.

        Returns the first row and the row count of each pattern's suffix array interval.
        """
        intervals = np.repeat([[0], [self._smaller[-1]]], len(ends), axis=1)
        active, matched_length = np.arange(len(ends)), 0
        while len(active):
            matched_length += 1
            next_symbols = symbols[ends[active] - matched_length]
            intervals[:, active[next_symbols < 0]] = 0
            active = active[next_symbols >= 0]
            next_symbols = next_symbols[next_symbols >= 0]
            intervals[:, active] = self._smaller[next_symbols] + self._transform.rank(
                next_symbols, intervals[:, active]
            )
            active = active[
                (intervals[0, active] < intervals[1, active])
                & (lengths[active] > matched_length)
            ]
        return intervals[0], intervals[1] - intervals[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._sampled[rows]
            positions[active[is_sampled]] = (
                self._positions[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.read(rows[~is_sampled])
            active = active[~is_sampled]
            rows = self._smaller[symbols] + ranks
            steps = steps + 1
        return positions
