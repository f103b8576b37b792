"""Corpus-wide counts of hashed text features (marks), used to find the hashes each bundle shares with other rows.

Each bundle pre-aggregates its own hashes, so even the most frequent hash is shuffled only once per bundle. Partial
counts are shuffled as packed arrays, one per bundle and hash range, and global counts are returned only for shared
hashes. With many bundles, a two-level tree aggregation is used: an intermediate (relay) stage merges the partial counts
of each group of bundles, and the global counts are propagated back through the same stage. This limits a task's fan-in
to about the square root of the number of bundles.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotelens.llm.arrays import (
    binary_array,
    chain_hashes,
    flat_bytes,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
)
from quotelens.llm.bundles import Bundle, Bundles
from quotelens.llm.columns import LARGE_VALUE_PARQUET_OPTIONS
from quotelens.session import materialize

_MARKS_PER_HASH_RANGE = 1 << 19
_BUNDLES_PER_GROUP = 4096

_PARTIAL_COUNTS_SCHEMA = "range bigint, bundle bigint, rank bigint, hashes binary, counts binary, shared binary, zones binary"
_GLOBAL_COUNTS_SCHEMA = "bundle bigint, ranks binary, counts binary, homes binary"


@dataclass(frozen=True)
class Marks:
    """One bundle's hashed features, as parallel arrays of hash, row index and zone id (a small integer)."""

    hashes: np.ndarray
    rows: np.ndarray
    zones: np.ndarray

    def in_hash_order(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct hashes after bit mixing, the marks' sort order, and each hash's offsets in it."""
        mixed_hashes = mix64(self.hashes)
        order = np.argsort(mixed_hashes)
        hash_offsets = run_offsets(mixed_hashes[order])
        return mixed_hashes[order[hash_offsets[:-1]]], order, hash_offsets

    def read(self, global_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each mark's corpus-wide count (0 if it occurs in only one row) and its *home*.

        The home identifies the first zone that contains the hash, so all marks of a duplicated passage tend to have
        the same home in every copy.
        """
        distinct_hashes, order, hash_offsets = self.in_hash_order()
        rank = np.empty(len(order), np.int64)
        rank[order] = parent_indices(hash_offsets)
        counts, homes = _index_counts_by_rank(global_counts, len(distinct_hashes))
        return counts[rank], homes[rank]


def _unpack_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _index_counts_by_rank(global_counts: pa.Table, size: int) -> np.ndarray:
    """Return the counts and homes of a source's distinct hashes, indexed by rank. Both are 0 for unshared hashes."""
    counts_and_homes = np.zeros((2, size), np.int64)
    shared_ranks, _ = _unpack_column(global_counts["ranks"], np.int32)
    counts_and_homes[:, shared_ranks] = [
        _unpack_column(global_counts[name], np.int64)[0] for name in ("counts", "homes")
    ]
    return counts_and_homes


def _partition_by_hash_range(
    source_id: int, hash_ranges: int, **arrays: np.ndarray
) -> pa.Table:
    range_ids = ((arrays["hashes"] >> 32) * np.uint64(hash_ranges) >> 32).astype(
        np.int64
    )
    offsets = run_offsets(range_ids)
    key_columns = {
        "range": range_ids[offsets[:-1]],
        "bundle": np.full(len(offsets) - 1, source_id),
        "rank": offsets[:-1],
    }
    return pa.table(
        key_columns
        | {name: binary_array(values, offsets) for name, values in arrays.items()}
    )


def _report(
    bundle: Bundle, mark: Callable[[Bundle], Marks], hash_ranges: int
) -> pa.Table:
    marks = mark(bundle)
    distinct_hashes, order, hash_offsets = marks.in_hash_order()
    rows = marks.rows[order]
    return _partition_by_hash_range(
        bundle.number,
        hash_ranges,
        hashes=distinct_hashes,
        counts=np.diff(hash_offsets).astype(np.int32),
        shared=np.minimum.reduceat(rows, hash_offsets[:-1])
        < np.maximum.reduceat(rows, hash_offsets[:-1]),
        zones=np.minimum.reduceat(marks.zones[order], hash_offsets[:-1]).astype(
            np.uint16
        ),
    )


class _HashRangeCounts:
    """Partial counts for one hash range, merged by hash. Relayed input has 64-bit counts and homes in ``zones``."""

    def __init__(self, partials: pa.Table, relayed: bool = False) -> None:
        partials = partials.sort_by("bundle")
        hashes, offsets = _unpack_column(partials["hashes"], np.uint64)
        self._order = np.argsort(hashes)
        self._report = parent_indices(offsets)
        self._senders = partials["bundle"].to_numpy()
        self._runs = run_offsets(hashes[self._order])
        self._shifts = partials["rank"].to_numpy() - offsets[:-1]
        first_idx = np.minimum.reduceat(self._order, self._runs[:-1])
        counts, _ = _unpack_column(
            partials["counts"], np.int64 if relayed else np.int32
        )
        zones = _unpack_column(partials["zones"], np.uint64 if relayed else np.uint16)[
            0
        ][first_idx]
        self.hashes, self.counts = hashes[first_idx], np.add.reduceat(
            counts[self._order], self._runs[:-1], dtype=np.int64
        )
        self.shared = (np.diff(self._runs) > 1) | _unpack_column(
            partials["shared"], bool
        )[0][first_idx]
        self.homes = (
            zones
            if relayed
            else chain_hashes(
                self._senders[self._report[first_idx]].view(np.uint64), zones
            )
        )

    def answers(self, counts: np.ndarray, homes: np.ndarray) -> pa.Table:
        """Return, for each source, the ranks, counts and homes of its hashes that have a nonzero count."""
        nonzero_idx = np.flatnonzero(counts)
        run_lengths = np.diff(self._runs)[nonzero_idx]
        input_idx = self._order[concat_ranges(self._runs[nonzero_idx], run_lengths)]
        input_order = np.argsort(input_idx)
        hash_idx = np.repeat(nonzero_idx, run_lengths)[input_order]
        partial_idx = self._report[input_idx[input_order]]
        offsets = run_offsets(partial_idx)
        ranks = (input_idx[input_order] + self._shifts[partial_idx]).astype(np.int32)
        arrays = {"ranks": ranks, "counts": counts[hash_idx], "homes": homes[hash_idx]}
        key_columns = {"bundle": self._senders[partial_idx[offsets[:-1]]]}
        return pa.table(
            key_columns
            | {name: binary_array(values, offsets) for name, values in arrays.items()}
        )


def _answered(partial_counts: DataFrame, relayed: bool) -> DataFrame:
    def aggregate_range(partials: pa.Table) -> pa.Table:
        merged = _HashRangeCounts(partials, relayed)
        return merged.answers(merged.counts * merged.shared, merged.homes)

    return _stored(
        partial_counts.groupBy("range").applyInArrow(
            aggregate_range, _GLOBAL_COUNTS_SCHEMA
        )
    )


def _stored(df: DataFrame) -> DataFrame:
    return materialize(df, {**LARGE_VALUE_PARQUET_OPTIONS, "compression": "zstd"})


def count_shared_hashes(
    bundles: Bundles, mark: Callable[[Bundle], Marks], bytes_per_mark: float
) -> DataFrame:
    """Return global counts by bundle for ``Marks.read``. The ``bytes_per_mark`` estimate only affects partitioning."""
    hash_ranges = math.ceil(
        (bundles.text_bytes + 1) / bytes_per_mark / _MARKS_PER_HASH_RANGE
    )
    num_bundles = bundles.table.count()
    num_groups = min(num_bundles // _BUNDLES_PER_GROUP, math.isqrt(num_bundles)) + 1
    partial_counts = bundles.each(
        partial(_report, mark=mark, hash_ranges=math.ceil(hash_ranges / num_groups)),
        _PARTIAL_COUNTS_SCHEMA,
    )
    if num_groups == 1:
        return _answered(partial_counts, relayed=False)

    def merge_partial_counts(partials: pa.Table) -> pa.Table:
        merged = _HashRangeCounts(partials)
        source_id = partials["range"][0].as_py()
        arrays = {
            "hashes": merged.hashes,
            "counts": merged.counts,
            "shared": merged.shared,
            "zones": merged.homes,
        }
        return _partition_by_hash_range(source_id, hash_ranges, **arrays)

    def propagate_global_counts(partials: pa.Table, totals: pa.Table) -> pa.Table:
        merged = _HashRangeCounts(partials)
        return merged.answers(*_index_counts_by_rank(totals, len(merged.hashes)))

    group_key = expr(f"range * {num_groups} + pmod(xxhash64(bundle), {num_groups})")
    grouped = partial_counts.withColumn("range", group_key).groupBy("range")
    global_counts = _answered(
        grouped.applyInArrow(merge_partial_counts, _PARTIAL_COUNTS_SCHEMA), relayed=True
    )
    return _stored(
        grouped.cogroup(global_counts.groupBy("bundle")).applyInArrow(
            propagate_global_counts, _GLOBAL_COUNTS_SCHEMA
        )
    )
