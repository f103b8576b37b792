"""External-memory construction of suffix and LCP arrays by induced sorting (SA-IS).

A suffix is *S-type* if it sorts before the suffix at the next position, and *L-type* otherwise. An S-type suffix that
directly follows an L-type suffix is an *LMS* (leftmost S-type) suffix; these seed the sort. Given the sorted LMS
suffixes, an ascending pass over a priority queue places each L-type suffix when its successor in the text is popped,
and a descending pass does the same for the S-type suffixes (Nong, Zhang and Chan, 2009). Each queue entry stores the
length of its longest common prefix (LCP) with the previous entry, from which the LCPs of induced entries are derived
(Fischer, 2011; Bingmann, Fischer and Osipov, 2013). The order and LCPs of the LMS suffixes are computed recursively on
a reduced text, at most half as long, that replaces each LMS substring with its rank.

Every step processes one block at a time and every large array is file-backed, so memory use does not grow with the
text. Queues are read sequentially; the symbol preceding a suffix is looked up in the memory-mapped text.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from quotelens.llm.arrays import run_offsets
from quotelens.llm.spill import SpillConfig, SuffixQueue, index_type

# Batches of (keys, positions, LCPs) for suffixes in sorted order. The LCPs are None when not needed.
Tuples = Iterable[tuple[np.ndarray, np.ndarray, np.ndarray | None]]


def _common_prefix(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_lcps: np.ndarray,
    limit: np.ndarray | int,
):
    """Return the LCP of each suffix pair, up to ``limit``, starting from the known lower bounds ``min_lcps``."""
    lcps = np.minimum(min_lcps, limit)
    limit = np.broadcast_to(limit, lcps.shape)
    active = (lcps < limit).nonzero()[0]
    while len(active):
        offsets = lcps.take(active)
        matches = text.take(left.take(active) + offsets) == text.take(
            right.take(active) + offsets
        )
        offsets += matches
        lcps[active] = offsets
        active = active.compress(matches & (offsets < limit[active]))
    return lcps


class _LcpInducer:
    """Induces LCPs: for consecutive suffixes in a bucket, one plus the minimum LCP between their source suffixes."""

    def __init__(self, num_buckets: int, max_lcp: int, spill: SpillConfig) -> None:
        self._cap = max_lcp
        self._after_last_source = spill.zeros(num_buckets, np.int64)
        # Monotonic stack: ranks and LCPs of past entries smaller than all later ones, at most one per capped value.
        self._ranks = np.zeros(1, np.int64)
        self._minima = np.zeros(1, np.min_scalar_type(max_lcp + 1))
        self._beyond_cap = self._minima + max_lcp + 1

    def induce(
        self,
        popped: slice,
        lcps: np.ndarray,
        sources: np.ndarray,
        buckets: np.ndarray,
        offsets: np.ndarray,
    ):
        """Return the LCPs induced by ``sources`` (indexes into ``popped``), grouped into ``buckets`` by ``offsets``."""
        stack_size = len(self._ranks)
        values = np.concatenate([self._minima, lcps, self._beyond_cap])
        start_ranks = self._after_last_source.take(buckets)
        self._after_last_source[buckets] = sources.take(offsets[1:] - 1) + (
            popped.start + 1
        )

        bounds = np.empty(2 * len(sources), np.int64)
        np.add(sources, stack_size + 1, out=bounds[1::2])
        bounds[2::2] = bounds[1:-1:2]
        bounds[::2][offsets[:-1]] = self._ranks.searchsorted(start_ranks)
        induced_lcps = np.minimum(
            np.minimum.reduceat(values, bounds)[::2] + 1, self._cap
        )
        induced_lcps[offsets[:-1].compress(start_ranks == 0)] = 0

        # No value before the last occurrence of the minimum can be smaller than all later values.
        last_min = len(values) - 1 - int(values[::-1].argmin())
        retained = (
            last_min
            + (
                values[last_min:-1] < np.minimum.accumulate(values[:last_min:-1])[::-1]
            ).nonzero()[0]
        )
        split = retained.searchsorted(stack_size)
        self._ranks = np.concatenate(
            [
                self._ranks.take(retained[:split]),
                retained[split:] + (popped.start - stack_size),
            ]
        )
        self._minima = values.take(retained)
        return induced_lcps


class _RecursionLevel:
    """One level of the SA-IS recursion. A suffix's *key* is twice its first symbol, plus one if it is S-type."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, spill: SpillConfig
    ) -> None:
        self.text = text
        self.spill = spill
        self.index = index_type(len(text))
        self.top_key = 2 * alphabet_size - 1
        self.keys = spill.zeros(len(text), np.min_scalar_type(self.top_key))
        self.key_counts = spill.zeros(2 * alphabet_size, np.int64)
        self._classify()
        # The ascending pass visits only L-type and LMS suffixes.
        self.ascent_counts = spill.zeros(2 * alphabet_size, np.int64)
        self.ascent_counts[::2] = self.key_counts[::2]
        self.seeds = self._find_seeds()

    def _classify(self) -> None:
        next_key = 2
        for block in self.spill.blocks(len(self.text), backward=True):
            symbols = self.text[block].astype(np.int64)
            diffs = np.diff(symbols, append=next_key >> 1)
            next_change = np.minimum.accumulate(
                np.where(diffs, np.arange(len(diffs)), len(diffs))[::-1]
            )[::-1]
            self.keys[block] = keys = (
                2 * symbols + np.append(diffs > 0, next_key & 1)[next_change]
            )
            np.add.at(self.key_counts, keys, 1)
            next_key = keys[0]

    def _are_seeds(self, positions: np.ndarray) -> np.ndarray:
        return (self.keys.take(positions) & ~self.keys.take(positions - 1) & 1).astype(
            bool
        )

    def _find_seeds(self) -> np.ndarray:
        lms_positions = self.spill.zeros(len(self.text) // 2, self.index)
        count = 0
        for block in self.spill.blocks(len(self.text)):
            block_lms = (
                block.start
                + self._are_seeds(np.arange(block.start, block.stop)).nonzero()[0]
            )
            np.add.at(self.ascent_counts, self.keys[block_lms], 1)
            lms_positions[count : count + len(block_lms)] = block_lms
            count += len(block_lms)
        return lms_positions[:count]

    def _sweep(self, start: Tuples, max_lcp: int, *, descending: bool) -> SuffixQueue:
        """Run one induction pass: seed a queue with ``start``, then drain it, inducing each suffix's predecessor."""

        def group_by_bucket(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            offsets = run_offsets(keys)
            distinct_keys = keys.take(offsets[:-1]).astype(np.int64)
            return (
                self.top_key - distinct_keys if descending else distinct_keys
            ), offsets

        counts = self.key_counts[::-1] if descending else self.ascent_counts
        queue = SuffixQueue(
            counts, self.index, np.min_scalar_type(max_lcp + 1), self.spill
        )
        for keys, positions, lcps in start:
            queue.push(*group_by_bucket(keys), positions, lcps)
        if max_lcp:
            inducer = _LcpInducer(len(counts), max_lcp, self.spill)
            is_boundary = self._seams(counts, len(queue.positions))
        while popped := queue.pop():
            # The predecessor of position 0 wraps to -1, which puts the sentinel in its own bucket.
            predecessors = queue.positions[popped] - np.int64(1)
            keys = self.keys.take(predecessors)
            sources = (keys & 1 == descending).nonzero()[0]
            sources = sources.take(keys.take(sources).argsort(kind="stable"))
            (buckets, offsets), lcps = group_by_bucket(keys.take(sources)), None
            if max_lcp:
                self._close_seams(
                    queue, popped.start + is_boundary[popped].nonzero()[0], max_lcp
                )
                lcps = inducer.induce(
                    popped, queue.lcps[popped], sources, buckets, offsets
                )
            queue.push(buckets, offsets, predecessors.take(sources), lcps)
        return queue

    def _seams(self, counts: np.ndarray, size: int) -> np.ndarray:
        """Return a mask of the queue positions on the boundary between a symbol's L-type and S-type suffixes."""
        is_boundary = self.spill.zeros(size, bool)
        counts_by_symbol = counts.reshape(-1, 2)
        offset = 0
        for block in self.spill.blocks(len(counts_by_symbol)):
            num_first, num_second = counts_by_symbol[block].T
            ends = offset + np.cumsum(num_first + num_second)
            (
                is_boundary[(ends - num_second)[(num_first > 0) & (num_second > 0)]],
                offset,
            ) = True, int(ends[-1])
        return is_boundary

    def _close_seams(
        self, queue: SuffixQueue, boundaries: np.ndarray, max_lcp: int
    ) -> None:
        """Recompute the LCPs at L/S boundaries, where a bucket's first entry may incorrectly hold 0."""
        if len(boundaries):
            left = queue.positions.take(boundaries - 1)
            right = queue.positions.take(boundaries)
            queue.lcps[boundaries] = _common_prefix(
                self.text, left, right, np.ones_like(boundaries), max_lcp
            )

    def _large_suffixes(self, ascending_queue: SuffixQueue, max_lcp: int) -> Tuples:
        """Yield the sorted L-type suffixes in descending order, each with its LCP with the next greater one."""
        previous_key = -1
        for block in self.spill.blocks(len(ascending_queue.positions), backward=True):
            positions = ascending_queue.positions[block][::-1]
            lcps = ascending_queue.lcps[1:][block][::-1]
            keys = self.keys.take(positions)
            l_type = (keys & 1 == 0).nonzero()[0]
            same_bucket = np.append(int(keys[0]) == previous_key, keys[1:] == keys[:-1])
            yield keys.take(l_type), positions.take(l_type), (
                (lcps * same_bucket).take(l_type) if max_lcp else None
            )
            previous_key = int(keys[-1])

    def _seeds_by_key(self) -> Tuples:
        """Yield the LMS suffixes in blocks, each sorted by first symbol only."""
        for block in self.spill.blocks(len(self.seeds)):
            keys = self.keys.take(self.seeds[block])
            order = keys.argsort(kind="stable")
            yield keys.take(order), self.seeds[block].take(order), None

    def induce(
        self, lms_suffixes: Tuples, max_lcp: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Induce the order of all suffixes, and their LCPs up to ``max_lcp``, from the order of the LMS suffixes."""
        l_suffixes = self._large_suffixes(
            self._sweep(lms_suffixes, max_lcp, descending=False), max_lcp
        )
        descending_queue = self._sweep(l_suffixes, max_lcp, descending=True)
        descending_queue.positions[-1] = len(self.text) - 1
        return descending_queue.positions[::-1], descending_queue.lcps[:0:-1]

    def reduce(self) -> tuple[np.ndarray, int]:
        """Return the reduced text, which holds the rank of each LMS substring, and the number of distinct ranks."""
        lms_lookup = self.spill.zeros(len(self.text) // 2 + 1, self.index)
        for block in self.spill.blocks(len(self.seeds)):
            lms_lookup[self.seeds[block] >> 1] = np.arange(block.start, block.stop)
        # Inducing from LMS suffixes in any order sorts them by their LMS substrings.
        order, _ = self.induce(self._seeds_by_key(), 0)

        reduced_text = self.spill.zeros(len(self.seeds), self.index)
        num_ranks = 0
        last_position = 0
        last_length = 0
        for block in self.spill.blocks(len(order)):
            positions = order[block].astype(np.int64)
            positions = positions.compress(self._are_seeds(positions))
            if not len(positions):
                continue
            lms_indexes = lms_lookup.take(positions >> 1).astype(np.int64)
            lengths = self.seeds.take(lms_indexes + 1, mode="clip") - positions + 1
            compare_limits = lengths * (np.diff(lengths, prepend=last_length) == 0)
            previous_positions = np.append(last_position, positions[:-1])
            lcps = _common_prefix(
                self.text,
                previous_positions,
                positions,
                np.zeros_like(lengths),
                compare_limits,
            )
            ranks = num_ranks + np.cumsum(lcps < lengths)
            reduced_text[lms_indexes] = ranks - 1
            num_ranks = int(ranks[-1])
            last_position = positions[-1]
            last_length = lengths[-1]
        return reduced_text, num_ranks

    def expand(
        self, order: np.ndarray, reduced_lcps: np.ndarray, max_lcp: int
    ) -> Tuples:
        """Yield the LMS suffixes in the reduced text's suffix order, with LCPs converted to this level's symbols."""
        yield self.keys[-1:], self.seeds[-1:], None
        for block in self.spill.blocks(len(order) - 1):
            lms_indexes = order[block.start : block.stop + 1]
            positions = self.seeds.take(lms_indexes).astype(np.int64)
            left, right = positions[:-1], positions[1:]
            min_lcps = (
                self.seeds.take(lms_indexes[1:] + reduced_lcps[1:][block]) - right
            )
            yield self.keys.take(right), right, _common_prefix(
                self.text, left, right, min_lcps, max_lcp
            )


def suffix_array(
    text: np.ndarray, alphabet_size: int, max_lcp: int, spill: SpillConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with the previous one, capped at ``max_lcp``.

    All symbols must be less than ``alphabet_size``, and the text must end with a sentinel 0 that occurs nowhere else.
    """
    if len(text) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.uint8)
    level = _RecursionLevel(text, alphabet_size, spill)
    reduced_text, num_ranks = level.reduce()
    if num_ranks < len(reduced_text):
        # Each reduced symbol represents at least two symbols, so the LCP cap can be halved.
        order, reduced_lcps = suffix_array(
            reduced_text, num_ranks, (max_lcp + 1) // 2, spill
        )
    else:
        order = spill.zeros(num_ranks, reduced_text.dtype)
        reduced_lcps = spill.zeros(num_ranks, np.uint8)
        for block in spill.blocks(num_ranks):
            order[reduced_text[block]] = np.arange(block.start, block.stop)
    return level.induce(level.expand(order, reduced_lcps, max_lcp), max_lcp)
