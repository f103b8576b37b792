"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing one query with 64 at a time.

Fingerprints are stored transposed: a *block* holds 64 of them, one per *lane*, as 64 words where word p holds bit p
of every lane. Their distances to a query use the same layout, one word per counter bit, so a few bitwise
operations update all 64 counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from quotelens.llm.arrays import (
    iter_slices,
    parent_indices,
    sizes_to_offsets,
    concat_ranges,
)

BITS = 64
_ALL_BITS_MASK = np.uint64(2**BITS - 1)
_PLANES_PER_CHECK = 8
_COMPARISONS_PER_BATCH = 1 << 15


def words_to_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def bits_to_words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into words along the last axis. This is the inverse of ``words_to_bits``."""
    return np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little").view(
        "<u8"
    )[..., 0]


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into words indexed by plane and block. The last block is zero-padded."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    return bits_to_words(words_to_bits(padded).T.reshape(BITS, -1, BITS))


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare ``queries[i]`` with ``blocks[i]`` under the mask ``lanes[i]``. Returns (i, lane) within ``radius``."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    num_digits = max(radius.bit_length(), 1)
    bias = 2**num_digits - 1 - radius
    counters = [
        np.full(len(queries), _ALL_BITS_MASK if bias >> digit & 1 else 0, np.uint64)
        for digit in range(num_digits)
    ]
    active = np.arange(len(queries))
    for first_plane in range(0, BITS, _PLANES_PER_CHECK):
        for plane in range(first_plane, first_plane + _PLANES_PER_CHECK, 2):
            diff_a, diff_b = (
                planes[bit][blocks] ^ -(queries >> bit & 1)
                for bit in (plane, plane + 1)
            )
            # A carry-save adder adds two planes to the lowest digit, leaving a single carry to propagate.
            partial_sum = diff_a ^ diff_b
            counters[0], carry = (
                counters[0] ^ partial_sum,
                diff_a & diff_b | counters[0] & partial_sum,
            )
            for digit in range(1, num_digits):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            lanes = lanes & ~carry
        remaining = np.flatnonzero(lanes)
        active, queries, blocks, lanes, *counters = (
            array[remaining] for array in (active, queries, blocks, lanes, *counters)
        )
        if not len(active):
            break
    matches, lane = np.nonzero(words_to_bits(lanes))
    return active[matches], lane


def find_pairs_within_radius(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, the indices of all pairs within ``radius`` that share a bucket defined by ``offsets``."""
    planes = bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    ends = offsets[1:][parent_indices(offsets)]
    block_counts = np.where(starts < ends, (ends - 1) // BITS - starts // BITS + 1, 0)
    for batch in iter_slices(sizes_to_offsets(block_counts), _COMPARISONS_PER_BATCH):
        rows = np.repeat(starts[batch] - 1, block_counts[batch])
        blocks = concat_ranges(starts[batch] // BITS, block_counts[batch])
        skip_low = np.maximum(starts[rows] - BITS * blocks, 0).astype(np.uint64)
        skip_high = np.maximum(BITS * (blocks + 1) - ends[rows], 0).astype(np.uint64)
        matches, lane = find_lanes_within_radius(
            planes,
            fingerprints[rows],
            blocks,
            _ALL_BITS_MASK << skip_low & _ALL_BITS_MASK >> skip_high,
            radius,
        )
        yield rows[matches], BITS * blocks[matches] + lane
