"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, starmap
from struct import Struct
from tempfile import TemporaryFile
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

_BLOCK_HEADER, _NO_BLOCK = Struct("<qq"), -1
_CHUNK_OVERHEAD_BYTES = 128


@dataclass(frozen=True)
class SpillWorkspace:
    """Spill location and limits for a task. Spill files are anonymous and are deleted once no longer referenced.

    Attributes:
        folder: a mounted directory for the spill files.
        memory_bytes: the maximum number of bytes that one array or queue keeps in memory.
        block: the number of entries processed at a time.
    """

    folder: str
    memory_bytes: int = 16 << 20
    block: int = 1 << 17

    def file(self) -> BinaryIO:
        """Create an empty temporary file."""
        return TemporaryFile(dir=self.folder, prefix="spill-")

    def zeros(self, count: int, kind: DTypeLike) -> np.ndarray:
        """Allocate an array of zeros, memory-mapped if it exceeds the memory budget."""
        if count * np.dtype(kind).itemsize <= self.memory_bytes:
            return np.zeros(count, kind)
        with self.file() as file:
            return np.asarray(np.memmap(file, kind, "w+", shape=count))

    def blocks(self, count: int) -> list[tuple[int, int]]:
        """Return the ``(start, end)`` ranges that split ``count`` entries into blocks."""
        return [
            (start, min(start + self.block, count))
            for start in range(0, count, self.block)
        ]


class SpillBuffer:
    """An append-only array whose final length is not known in advance."""

    def __init__(self, workspace: SpillWorkspace, kind: DTypeLike):
        self._workspace, self._kind = workspace, kind
        self._held, self._file = bytearray(), None

    def append(self, values: np.ndarray) -> None:
        """Append values, spilling to disk if the buffer exceeds the memory budget."""
        self._held += values.astype(self._kind, copy=False).tobytes()
        if len(self._held) > self._workspace.memory_bytes:
            self._file = self._file or self._workspace.file()
            self._file.write(self._held)
            self._held.clear()

    def finish(self) -> np.ndarray:
        """Return all values as one array, memory-mapped if the buffer has spilled."""
        if self._file is None:
            return np.frombuffer(self._held, self._kind)
        with self._file as file:
            file.write(self._held)
            file.flush()
            return np.asarray(np.memmap(file, self._kind, "r"))


class SpillQueue:
    """A monotone priority queue of 64-bit entries, with one bucket per priority, drained in a single pass.

    Entries in a bucket keep their insertion order. When the queue exceeds the memory budget, all buckets are
    appended to one file in blocks. Each block points to the previous block of its bucket, so only one offset
    per bucket stays in memory.
    """

    def __init__(self, workspace: SpillWorkspace):
        self._workspace = workspace
        self._file = None
        self._held_bytes = 0
        self._held: dict[int, list[np.ndarray]] = defaultdict(list)
        self._last_spilled: dict[int, int] = {}

    def __enter__(self) -> SpillQueue:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._file:
            self._file.close()

    def push(self, bucket: int, entries: np.ndarray) -> None:
        """Append entries to a bucket."""
        self._held[bucket].append(entries.copy())
        self._held_bytes += entries.nbytes + _CHUNK_OVERHEAD_BYTES
        if self._held_bytes > self._workspace.memory_bytes:
            self._spill()

    def drain(self, bucket: int) -> Iterator[np.ndarray]:
        """Pop a bucket's entries in blocks in FIFO order, including any pushed during iteration."""
        while bucket in self._last_spilled or bucket in self._held:
            if bucket in self._last_spilled:
                yield from starmap(
                    self._read, reversed(list(self._take_spilled(bucket)))
                )
            else:
                yield from self._take_held(bucket)

    def drain_backwards(self, bucket: int) -> Iterator[np.ndarray]:
        """Pop a bucket's entries in blocks in LIFO order. The bucket must receive no further pushes."""
        in_memory = reversed(list(self._take_held(bucket)))
        return (
            block[::-1]
            for block in chain(
                in_memory, starmap(self._read, self._take_spilled(bucket))
            )
        )

    def _take_held(self, bucket: int) -> Iterator[np.ndarray]:
        chunks = self._held.pop(bucket, [])
        start = 0
        size = 0
        self._held_bytes -= sum(
            chunk.nbytes + _CHUNK_OVERHEAD_BYTES for chunk in chunks
        )
        for end, chunk in enumerate(chunks, 1):
            size += len(chunk)
            if size >= self._workspace.block or end == len(chunks):
                yield np.concatenate(chunks[start:end])
                start, size = end, 0

    def _take_spilled(self, bucket: int) -> Iterator[tuple[int, int]]:
        """Pop the file offset and size of each of the bucket's spilled blocks, from last to first."""
        offset = self._last_spilled.pop(bucket, _NO_BLOCK)
        while offset != _NO_BLOCK:
            prev_offset, size = _BLOCK_HEADER.unpack(
                os.pread(self._file.fileno(), _BLOCK_HEADER.size, offset)
            )
            yield offset + _BLOCK_HEADER.size, size
            offset = prev_offset

    def _spill(self) -> None:
        self._file = self._file or self._workspace.file()
        for bucket in list(self._held):
            for block in self._take_held(bucket):
                header = _BLOCK_HEADER.pack(
                    self._last_spilled.get(bucket, _NO_BLOCK), block.nbytes
                )
                self._last_spilled[bucket] = self._file.tell()
                self._file.writelines([header, block])
        self._file.flush()

    def _read(self, offset: int, size: int) -> np.ndarray:
        return np.frombuffer(
            os.pread(self._file.fileno(), size, offset), np.int64
        ).copy()
