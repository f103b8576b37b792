"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Spill files are anonymous, so they are deleted when their arrays are freed or the task fails, and retries start clean.
"""

from __future__ import annotations

import io
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class SpillConfig:
    """Settings for spilling a task's arrays to disk.

    Attributes:
        folder: A mounted directory for spill files. If None, all arrays stay in memory.
        array_bytes: The size above which an array is backed by a memory-mapped file.
        block: The number of elements to process at a time.
    """

    folder: str | None
    array_bytes: int = 8 << 20
    block: int = 1 << 15

    def blocks(self, size: int, *, backward: bool = False) -> Iterator[slice]:
        """Iterate over block-sized slices of an array with ``size`` elements."""
        starts = range(0, size, self.block)
        return (
            slice(start, min(start + self.block, size))
            for start in (reversed(starts) if backward else starts)
        )

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it needs to spill."""
        if self.folder is None or size * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class SpooledArray:
    """An append-only array whose length is not known in advance."""

    def __init__(self, spill: SpillConfig, dtype: DTypeLike) -> None:
        self._spill, self._dtype = spill, dtype
        folder = spill.folder
        self._file = (
            tempfile.SpooledTemporaryFile(spill.array_bytes, dir=folder)
            if folder
            else io.BytesIO()
        )

    def append(self, values: np.ndarray) -> None:
        """Append values to the array."""
        self._file.write(np.asarray(values, self._dtype).tobytes())

    def finish(self) -> np.ndarray:
        """Close the spool and return all values as a read-only array."""
        with self._file as file:
            file.flush()
            if self._spill.folder and file.tell() > self._spill.array_bytes:
                return np.asarray(np.memmap(file, self._dtype, "r"))
            file.seek(0)
            return np.frombuffer(file.read(), self._dtype)


def index_type(size: int) -> type:
    """Return int32 if it can index an array of this size, otherwise int64."""
    return np.int32 if size < 2**31 else np.int64


class SuffixQueue:
    """A disk-backed, monotone priority queue of (position, lcp) tuples. Ties are popped in FIFO order.

    Implemented as a bucket queue: the tuple count per priority is known in advance, so each priority gets a contiguous
    region of the file. Pushes append to those regions, and pops read the file sequentially.

    Attributes:
        positions, lcps: All tuples in pop order. ``lcps`` has an extra trailing 0.
    """

    def __init__(
        self,
        capacities: np.ndarray,
        position_type: DTypeLike,
        lcp_type: DTypeLike,
        spill: SpillConfig,
    ) -> None:
        self._tails = spill.zeros(len(capacities), np.int64)
        size = 0
        for block in spill.blocks(len(capacities)):
            ends = size + np.cumsum(capacities[block])
            self._tails[block], size = ends - capacities[block], int(ends[-1])
        self.positions = spill.zeros(size, position_type)
        self.lcps = spill.zeros(size + 1, lcp_type)
        self._arrived = spill.zeros(size + 1, bool)
        self._head = 0
        self._block = spill.block
        self._steps = np.arange(min(spill.block, size))

    def push(
        self,
        priorities: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        lcps: np.ndarray | None,
    ) -> None:
        """Enqueue up to one block of tuples. ``offsets`` delimits the tuples of each of the distinct ``priorities``."""
        tails = self._tails.take(priorities)
        sizes = offsets[1:] - offsets[:-1]
        self._tails[priorities] = tails + sizes
        slots = (tails - offsets[:-1]).repeat(sizes)
        slots += self._steps[: len(slots)]
        self.positions[slots], self._arrived[slots] = (
            positions.astype(self.positions.dtype, copy=False),
            True,
        )
        if lcps is not None:
            self.lcps[slots] = lcps

    def pop(self) -> slice | None:
        """Dequeue up to one block of tuples that no later push can precede. Return their slice, or None when done."""
        is_filled = self._arrived[self._head : self._head + self._block]
        if not is_filled[0]:
            return None
        start, self._head = self._head, self._head + (
            int(is_filled.argmin()) or len(is_filled)
        )
        return slice(start, self._head)
