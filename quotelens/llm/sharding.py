"""Sharding along a Hilbert curve, so that a filter on any of several columns can skip most files."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from quotelens.llm.columns import pack_rows, row_key, unpack_rows
from quotelens.operators.ordering import number_rows, running_totals
from quotelens.session import materialize

_INDEX_BITS = 63
_MAX_CELL_BITS = 16


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute Hilbert indices from one array of ``bits``-bit cell coordinates per dimension (Skilling, 2004)."""
    axes = [np.array(cell, dtype=np.int64) for cell in cells]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the axes' bits, most significant first, now gives the Gray code of the index.
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _compute_quantile_bins(
    points: DataFrame, bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the lower bounds and ids of each column's non-empty bins, at most ``2 ** bits`` per column.

    Values are binned by their exact midrank across all rows, so bins have roughly equal row counts regardless of the
    value distribution.
    """
    names = points.columns
    # Structs with only one field populated let columns of different types share a single pass.
    sparse_structs = [
        struct(*(when(lit(name == active), col(name)).alias(name) for name in names))
        for active in names
    ]
    counts = (
        points.select(posexplode(array(*sparse_structs)).alias("axis", "value"))
        .groupBy("axis", "value")
        .count()
    )
    bin_id = expr(
        f"(2 * weight_before + count) * {2 ** (bits - 1)} DIV weight_total"
    ).alias("cell")
    ranked = running_totals(materialize(counts), ["axis"], "value", "count")
    lower_bounds = (
        ranked.groupBy(bin_id)
        .agg(*(F.min(f"value.{name}").alias(name) for name in names))
        .toArrow()
        .sort_by("cell")
    )
    non_empty_bins = (lower_bounds.select([name, "cell"]).drop_null() for name in names)
    return [(table[0].to_numpy(), table[1].to_numpy()) for table in non_empty_bins]


def _curve_index(
    point: Column, quantile_bins: list[tuple[np.ndarray, np.ndarray]], bits: int
) -> Column:
    def compute_indices(points: pa.Array) -> pa.Array:
        cells = np.zeros((len(quantile_bins), len(points)), dtype=np.int64)
        for axis_cells, values, (lower_bounds, bin_ids) in zip(
            cells, points.flatten(), quantile_bins
        ):
            positions = (
                np.searchsorted(
                    lower_bounds,
                    values.drop_null().to_numpy(zero_copy_only=False),
                    side="right",
                )
                - 1
            )
            axis_cells[values.is_valid().to_numpy(zero_copy_only=False)] = bin_ids[
                positions
            ]
        return pa.array(hilbert_index(cells, bits))

    return arrow_udf(compute_indices, "bigint")(point)


def hilbert_shards(
    documents: DataFrame, dimensions: Sequence[Column | str], shards: int, bits: int = 8
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` in Hilbert order, with shard sizes differing by at most one row.

    Dimensions may be numeric, string or temporal. Nulls go in the lowest bin and NaNs in the highest. Slots are
    consecutive from 0 within each shard. Rows in the same cell are ordered by id (nulls first), then by digest. A cell
    may be split across shards, so a dense cell cannot skew shard sizes. The documents are shuffled once.
    """
    if (
        shards < 1
        or not 1 <= bits <= _MAX_CELL_BITS
        or not 1 <= bits * len(dimensions) <= _INDEX_BITS
    ):
        raise ValueError(
            f"it takes a shard, 1 to {_MAX_CELL_BITS} bits per dimension and at most {_INDEX_BITS} in all"
        )
    axes = [col(axis) if isinstance(axis, str) else axis for axis in dimensions]
    axes = [axis.alias(f"axis{index}") for index, axis in enumerate(axes)]
    index = _curve_index(
        struct(*axes), _compute_quantile_bins(documents.select(*axes), bits), bits
    )
    indexed = pack_rows(documents, index.alias("curve_index"), row_key(documents))
    ordered = number_rows(indexed, ["curve_index", "key"], "position")
    total_rows = max(ordered.count(), 1)
    sharded = ordered.withColumn(
        "shard", expr(f"int((position - 1) * {shards} DIV {total_rows})")
    )
    slot = expr(f"position - 1 - (shard * {total_rows}L + {shards - 1}) DIV {shards}")
    return unpack_rows(sharded, "curve_index", "shard", slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``hilbert_shards`` output to a new Parquet table partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_bounds(sharded: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each shard's row count (``rows``) and a (low, high) struct per column, for data skipping."""
    bounds = (
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in columns
    )
    return sharded.groupBy("shard").agg(count("*").alias("rows"), *bounds)
