"""External-memory suffix sorting and LCP computation by induced sorting with disk-backed priority queues.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and
Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).

A suffix is *L-type* (falling) if it is greater than the next one and *S-type* (rising) if it is smaller; an
S-type suffix preceded by an L-type one is an *LMS* suffix (valley). Given the sorted LMS suffixes, an ascending
pass sorts all L-type suffixes and a descending pass sorts all S-type ones: each dequeued suffix induces its
predecessor in the text. The LMS suffixes are sorted by naming the LMS substrings and recursing on the reduced
string of names. Longest common prefix (LCP) lengths are propagated from the reduced string to the LMS suffixes,
and from each suffix to the one it induces. Adjacent suffixes are compared directly only when they were not
induced together.

The suffix array is never materialized. Queue entries are streamed in blocks, and large texts and their reduced
strings are memory-mapped.
"""

from collections.abc import Iterator

import numpy as np

from starloom.llm.arrays import changes, stable_argsort
from starloom.llm.spill import SpillQueue, SpillBuffer, SpillWorkspace

MAX_LCP = 254
"""The largest supported cap on LCP lengths."""

# Entry layout, from the most significant bit: the suffix position, two bits for the type (S or L) of the
# preceding suffix in the text, and one byte for the LCP with the previous entry in the queue.
_POSITION_SHIFT = 10
_AFTER_RISING, _AFTER_FALLING = 1 << 9, 1 << 8
_UNKNOWN_LCP = 255

Blocks = Iterator[tuple[np.ndarray, np.ndarray]]


def iter_suffixes_descending(
    text: np.ndarray, workspace: SpillWorkspace, prefix_cap: int
) -> Blocks:
    """Yield the suffixes of a byte array in descending order, in blocks.

    Each block holds the suffix positions and each suffix's LCP with the previous one, capped at ``prefix_cap`` bytes.
    """
    if not 0 < prefix_cap <= MAX_LCP:
        raise ValueError(f"prefix_cap must be from 1 to {MAX_LCP}")
    if len(text):
        padded = _PaddedText(len(text), text.dtype, workspace)
        padded.symbols[:] = text
        yield from _RecursionLevel(padded, np.arange(257), workspace).sort(prefix_cap)


class _PaddedText:
    """A buffer of ``symbols``, padded so that it can also be read as 64-bit words."""

    def __init__(self, length: int, kind: np.dtype, workspace: SpillWorkspace):
        self._words = workspace.zeros(length * kind.itemsize // 8 + 2, np.dtype("<u8"))
        self.symbols = self._words.view(kind)[:length]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions; position -1 is clipped to the first symbol."""
        return self.symbols.take(positions, mode="clip")

    def common_prefixes(
        self, left: np.ndarray, right: np.ndarray, caps: np.ndarray | int
    ) -> np.ndarray:
        """Return the LCP length in symbols for each pair of suffix positions, limited to ``caps``."""
        itemsize = self.symbols.itemsize
        limits = (
            np.minimum(len(self.symbols) - np.maximum(left, right), caps) * itemsize
        )
        left = left * itemsize
        right = right * itemsize
        offset = 8
        lcp_bytes = self._equal_bytes(left, right).astype(np.int64)
        active = np.flatnonzero((lcp_bytes == offset) & (limits > offset))
        while len(active):
            matched = self._equal_bytes(
                left.take(active) + offset, right.take(active) + offset
            )
            lcp_bytes[active] = matched + np.int64(offset)
            offset += 8
            active = active.compress((matched == 8) & (limits.take(active) > offset))
        return np.minimum(lcp_bytes, limits) // itemsize

    def _equal_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = self._eight_bytes(left) ^ self._eight_bytes(right)
        return np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3

    def _eight_bytes(self, byte_offsets: np.ndarray) -> np.ndarray:
        word_indices = byte_offsets >> 3
        shifts = (byte_offsets << 3 & 63).view(np.uint64)
        return (
            self._words.take(word_indices) >> shifts
            | self._words[1:].take(word_indices) << 64 - shifts
        )


def _find_lms_positions(text: np.ndarray, workspace: SpillWorkspace) -> np.ndarray:
    """Return the positions of the LMS suffixes.

    The last suffix is L-type, and a suffix that starts with the same symbol as the next one inherits its type.
    """
    lms_positions = SpillBuffer(workspace, np.min_scalar_type(-len(text)))
    next_is_s_type = False
    for start, end in reversed(workspace.blocks(len(text) - 1)):
        symbols = text[start:end]
        next_symbols = text[start + 1 : end + 1]
        is_s_type = np.append(symbols < next_symbols, next_is_s_type)
        ties = np.flatnonzero(symbols == next_symbols)
        run_ends = np.flatnonzero(np.diff(ties, append=-1) != 1)
        is_s_type[ties] = np.repeat(
            is_s_type[ties[run_ends] + 1], np.diff(run_ends, prepend=-1)
        )
        lms_positions.append(
            start + 1 + np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1])[::-1]
        )
        next_is_s_type = is_s_type[0]
    return lms_positions.finish()[::-1]


class _RecursionLevel:
    """The suffix sorter for one level of the recursion.

    The queues have one bucket per range ``bounds[i] <= symbol < bounds[i + 1]``. A bucket holds either one
    symbol and any number of suffixes, or several symbols and at most one block of suffixes.
    """

    def __init__(
        self, text: _PaddedText, bounds: np.ndarray, workspace: SpillWorkspace
    ):
        self.text = text
        self.bounds = bounds
        self.workspace = workspace
        self.valleys = _find_lms_positions(text.symbols, workspace)

    def sort(self, prefix_cap: int) -> Blocks:
        """Yield the positions of all suffixes in descending order, with their LCP lengths."""
        for entries, _ in self._induce(
            self._descending_valleys(prefix_cap), prefix_cap
        ):
            yield entries >> _POSITION_SHIFT, entries.astype(np.uint8)

    def _descending_valleys(self, prefix_cap: int) -> Iterator[np.ndarray]:
        if not len(self.valleys):
            return
        sorted_lms, names, bounds = self._name_stretches()
        if bounds[0] == 0:
            yield from self._unmeasured_valleys(sorted_lms)
            return
        del sorted_lms
        # Each name covers at least two symbols, so half the cap is enough for the reduced string.
        for lms_indices, name_lcps in _RecursionLevel(
            names, bounds, self.workspace
        ).sort((prefix_cap + 1) // 2):
            positions = self.valleys[lms_indices].astype(np.int64)
            lcps = np.minimum(
                self.valleys[lms_indices + name_lcps] - positions, prefix_cap
            )
            below_cap = np.flatnonzero(lcps[1:] < prefix_cap) + 1
            known_lcps = lcps[below_cap]
            tail_starts = (
                positions[below_cap] + known_lcps,
                positions[below_cap - 1] + known_lcps,
            )
            lcps[below_cap] = known_lcps + self.text.common_prefixes(
                *tail_starts, prefix_cap - known_lcps
            )
            yield positions << _POSITION_SHIFT | _AFTER_FALLING | lcps

    def _unmeasured_valleys(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        for start, end in self.workspace.blocks(len(positions)):
            yield positions[start:end].astype(np.int64) << _POSITION_SHIFT | (
                _AFTER_FALLING | _UNKNOWN_LCP
            )

    def _name_stretches(self) -> tuple[np.ndarray, _PaddedText, np.ndarray]:
        """Sort the LMS substrings and assign the same name to equal substrings.

        Returns the LMS positions in sorted order, their names in text order, and bucket bounds for the names.
        Names count down from the number of LMS positions, so the smallest is 0 only if all are unique.
        """
        workspace = self.workspace
        num_lms = len(self.valleys)
        dtype = self.valleys.dtype
        # LMS positions are never adjacent, so position // 2 is a unique slot index. A slot holds its substring's
        # length until it is assigned a name; the last substring, which is always unique, has length 0.
        slots = workspace.zeros(len(self.text.symbols) // 2 + 1, dtype)
        for start, end in workspace.blocks(num_lms - 1):
            slots[self.valleys[start:end] >> 1] = (
                np.diff(self.valleys[start : end + 1]) + 1
            )

        sorted_lms, pivots = SpillBuffer(workspace, dtype), []
        name = num_lms
        num_named = 0
        prev_position = 0
        prev_length = -1
        for entries, is_s_type in self._induce(self._unmeasured_valleys(self.valleys)):
            positions = (
                entries.compress(is_s_type & (entries & _AFTER_FALLING != 0))
                >> _POSITION_SHIFT
            )
            if len(positions):
                lengths = slots[positions >> 1]
                lcps = self.text.common_prefixes(
                    positions, np.append(prev_position, positions[:-1]), lengths
                )
                differs = (lcps < lengths) | (
                    lengths != np.append(prev_length, lengths[:-1])
                )
                slots[positions >> 1] = block_names = name - np.cumsum(differs)
                sorted_lms.append(positions)
                pivots += block_names[
                    -num_named % workspace.block :: workspace.block
                ].tolist()
                name = block_names[-1]
                num_named = num_named + len(positions)
                prev_position = positions[-1]
                prev_length = lengths[-1]

        names = _PaddedText(num_lms, dtype, workspace)
        for start, end in workspace.blocks(num_lms):
            names.symbols[start:end] = slots[self.valleys[start:end] >> 1]
        return (
            sorted_lms.finish(),
            names,
            np.unique([name, *pivots, *(pivot + 1 for pivot in pivots)]),
        )

    def _induce(
        self, descending_lms: Iterator[np.ndarray], prefix_cap: int = 0
    ) -> Blocks:
        """Yield all entries in descending order, with a mask of the S-type ones.

        Each pass reads its seeds in reverse from a queue that was filled in the opposite direction.
        """
        with SpillQueue(self.workspace) as l_type_queue:
            with SpillQueue(self.workspace) as lms_queue:
                for entries in descending_lms:
                    self._push(
                        lms_queue, entries, self.text.at(entries >> _POSITION_SHIFT)
                    )
                for bucket, entries, is_induced in self._sweep(
                    lms_queue, False, prefix_cap
                ):
                    if is_induced.any():
                        l_type_queue.push(
                            bucket,
                            (
                                entries
                                if is_induced.all()
                                else entries.compress(is_induced)
                            ),
                        )
            for _, entries, is_induced in self._sweep(l_type_queue, True, prefix_cap):
                yield entries, is_induced

    def _sweep(
        self, seeds: SpillQueue, descending: bool, prefix_cap: int
    ) -> Iterator[tuple]:
        """Scan the buckets in order, yielding the bucket, a block of entries, and a mask of the induced (non-seed) ones."""
        buckets = range(len(self.bounds) - 1)
        prev_entry = len(self.text.symbols) << _POSITION_SHIFT
        with SpillQueue(self.workspace) as queue:
            if not descending:
                self._push(queue, *self._sent_by(np.array([prev_entry]), descending))
            for bucket in reversed(buckets) if descending else buckets:
                drain_bucket = (
                    self._serve_mixed
                    if self.bounds[bucket + 1] - self.bounds[bucket] > 1
                    else self._serve_plain
                )
                for entries, is_induced in drain_bucket(
                    bucket, queue, seeds, descending
                ):
                    source_indices, lcps = _inducing_mask(entries, descending), None
                    if prefix_cap:
                        self._measure(entries, prev_entry, prefix_cap)
                        lcps, prev_entry = (
                            np.minimum(entries.astype(np.uint8) + 1, prefix_cap),
                            entries[-1],
                        )
                    if len(source_indices):
                        self._push(
                            queue,
                            *self._sent_by(entries.take(source_indices), descending),
                            source_indices,
                            lcps,
                        )
                    yield bucket, entries, is_induced

    def _serve_plain(
        self, bucket: int, queue: SpillQueue, seeds: SpillQueue, descending: bool
    ) -> Blocks:
        """Drain a single-symbol bucket: its entries, already sorted by insertion order, followed by its seeds."""
        for entries in queue.drain(bucket):
            yield entries, np.True_
        for entries in _iter_seeds_reversed(seeds, bucket):
            yield entries, np.False_

    def _serve_mixed(
        self, bucket: int, queue: SpillQueue, seeds: SpillQueue, descending: bool
    ) -> Blocks:
        """Sort a multi-symbol bucket in memory, including the suffixes that its own entries induce into it.

        Within a symbol, entries induced from earlier buckets come first, then those induced from this bucket
        in the order of their source entries, then the seeds.
        """
        queued_blocks = list(queue.drain(bucket))
        seed_blocks = list(_iter_seeds_reversed(seeds, bucket))
        if not queued_blocks and not seed_blocks:
            return
        (low, high), frontiers = self.bounds[bucket : bucket + 2], [
            np.concatenate(queued_blocks + seed_blocks)
        ]
        num_roots = size = len(frontiers[0])
        symbols = [self.text.at(frontiers[0] >> _POSITION_SHIFT)]
        parents = [np.arange(num_roots)]
        while len(frontier := frontiers[-1]):
            source_indices = _inducing_mask(frontier, descending)
            prev_symbols = self.text.at(
                (frontier.take(source_indices) >> _POSITION_SHIFT) - 1
            )
            source_indices = source_indices.compress(
                prev_symbols >= low if descending else prev_symbols < high
            )
            induced_entries, induced_symbols = self._sent_by(
                frontier[source_indices], descending
            )
            frontier[source_indices] &= ~(_AFTER_RISING | _AFTER_FALLING)
            frontiers.append(induced_entries)
            symbols.append(induced_symbols)
            parents.append(source_indices + size - len(frontier))
            size += len(source_indices)
        symbols = np.concatenate(symbols)
        num_queued = sum(map(len, queued_blocks))
        origins = np.repeat(
            np.int8([0, 2, 1]), [num_queued, num_roots - num_queued, size - num_roots]
        )
        sort_keys = 3 * (high - symbols if descending else symbols - low) + origins
        order = _argsort_chains(sort_keys, np.concatenate(parents), num_roots)
        yield np.concatenate(frontiers)[order] | changes(sort_keys[order]) * np.uint8(
            _UNKNOWN_LCP
        ), origins[order] < 2

    def _sent_by(
        self, source_entries: np.ndarray, is_s_type: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries and first symbols of the suffixes that precede ``source_entries`` in the text."""
        positions = (source_entries >> _POSITION_SHIFT) - 1
        symbols = self.text.at(positions)
        prev_symbols = self.text.at(positions - 1)
        prev_is_s_type = (
            prev_symbols <= symbols if is_s_type else prev_symbols < symbols
        )
        type_bits = (
            (prev_is_s_type + np.uint16(1))
            * np.uint16(_AFTER_FALLING)
            * (positions > 0)
        )
        return positions << _POSITION_SHIFT | (type_bits | _UNKNOWN_LCP), symbols

    def _measure(self, entries: np.ndarray, prev_entry: int, prefix_cap: int) -> None:
        """Fill in unknown LCPs by direct comparison, for entries that were not induced together with the previous one."""
        unknown_indices = np.flatnonzero(entries.astype(np.uint8) == _UNKNOWN_LCP)
        current = entries[unknown_indices]
        previous = np.append(prev_entry, entries)[unknown_indices]
        lcps = self.text.common_prefixes(
            current >> _POSITION_SHIFT, previous >> _POSITION_SHIFT, prefix_cap
        )
        entries[unknown_indices] = current - _UNKNOWN_LCP + lcps

    def _push(
        self,
        queue: SpillQueue,
        entries: np.ndarray,
        symbols: np.ndarray,
        source_indices: np.ndarray | None = None,
        lcps: np.ndarray | None = None,
    ) -> None:
        """Push entries to their buckets, each with its LCP with the previous entry that has the same symbol.

        For entries induced from ``source_indices`` of a block, that LCP is the range minimum of the block's
        ``lcps`` between the two source entries.
        """
        order = stable_argsort(symbols)
        entries = entries.take(order)
        symbols = symbols.take(order)
        if lcps is not None:
            min_lcps = np.minimum.reduceat(
                np.append(lcps, np.uint8(0)), source_indices[order] + 1
            )
            entries[1:] -= _UNKNOWN_LCP - min_lcps[:-1]
        entries[np.flatnonzero(changes(symbols))] |= _UNKNOWN_LCP
        starts = np.searchsorted(symbols, self.bounds)
        for bucket in np.flatnonzero(np.diff(starts)).tolist():
            queue.push(bucket, entries[starts[bucket] : starts[bucket + 1]])


def _inducing_mask(entries: np.ndarray, descending: bool) -> np.ndarray:
    """Return the indices of the entries whose preceding suffix is induced in this pass."""
    return np.flatnonzero(
        entries & (_AFTER_RISING if descending else _AFTER_FALLING) != 0
    )


def _iter_seeds_reversed(seeds: SpillQueue, bucket: int) -> Iterator[np.ndarray]:
    """Yield a bucket's entries in reverse, shifting the LCPs by one so that each still refers to the previous entry."""
    for entries in seeds.drain_backwards(bucket):
        yield entries & ~_UNKNOWN_LCP | np.append(
            np.uint8(_UNKNOWN_LCP), entries[:-1].astype(np.uint8)
        )


def _argsort_chains(
    keys: np.ndarray, parents: np.ndarray, num_roots: int
) -> np.ndarray:
    """Argsort by key, breaking ties by index among the first ``num_roots`` elements and by parent order otherwise."""
    order = stable_argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    tied = np.flatnonzero(order >= num_roots)
    ranks[order] = np.arange(len(keys))
    is_group_start = changes(keys[order[tied]])
    while True:
        ranks[order[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied.compress(~(is_group_start & np.roll(is_group_start, -1)))
        if not len(tied):
            return order
        members = order[tied]
        keys = ranks[members] * len(ranks) + ranks[parents[members]]
        refined_order = stable_argsort(keys)
        order[tied], is_group_start = members[refined_order], changes(
            keys[refined_order]
        )
        parents[members] = parents[parents[members]]
