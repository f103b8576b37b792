"""NumPy views of Arrow batches, for code that runs inside Spark tasks.

Ragged data is stored as a flat array plus ``offsets``: item i spans ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# 2 ** 64 divided by the golden ratio, the standard multiplier for bit mixing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    mixed *= _GOLDEN_RATIO_64
    return mixed


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays elementwise into order-dependent hashes."""
    chained = mix64(first)
    chained += second
    return chained


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    covered_width: int = 1,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` positions by doubling. Each input already spans ``covered_width``."""
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width = covered_width + step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for all (start, size) pairs."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    is_boundary = np.empty(len(keys[0]) + 1, dtype=bool)
    is_boundary[0] = is_boundary[-1] = True
    is_boundary[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return is_boundary.nonzero()[0]


def iter_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield consecutive slices of whole items. A slice may exceed ``size`` elements by less than its last item."""
    return itertools.starmap(
        slice, itertools.pairwise(run_offsets(offsets[:-1] // size).tolist())
    )


def iter_text_slices(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``size`` bytes without splitting any text."""
    return iter_slices(
        sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), size
    )


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flat_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating nulls as empty."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ragged data, storing each item as raw bytes."""
    buffers = [
        None,
        pa.array(offsets * data.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(data.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ragged values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each item's values."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by an integer ``key`` so that no group spans batches. Yields (batch, group offsets)."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = run_offsets(batch[key].to_numpy())[:-1]
        pending = batch[offsets[-1] :]
        if offsets[-1]:
            yield batch[: offsets[-1]], offsets
    if pending is not None:
        yield pending, np.array([0, len(pending)])


class Words:
    """A batch of texts tokenized into words.

    Attributes:
        data, text_offsets: The texts as ragged bytes.
        inside: Boolean mask of the bytes that belong to a word.
        starts, ends: The byte range of each word in ``data``.
        offsets: The offsets that group words by text.
        vocabulary, ids: The distinct words, and each word's index in that vocabulary.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = flat_bytes(texts)
        self.inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, dtype=bool)
        continues_word[1:-1] = self.inside[1:] & self.inside[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self.inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        encoded = binary_array(
            self.data[self.inside], sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()

    def line_offsets(self) -> np.ndarray:
        """Return the offsets that group words by line, skipping lines without words."""
        return np.union1d(
            self.offsets,
            np.searchsorted(self.starts, np.flatnonzero(self.data == 0x0A)),
        )
