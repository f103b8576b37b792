"""Row numbers, running totals and exact quantiles for groups of any size.

Spark's built-in versions sort or buffer a whole group in one task. These split the rows into range partitions of
similar size, compute within each partition, and exchange only per-partition subtotals. The partitioned data is
materialized before use, because range boundaries are sampled and would change on recomputation.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    expr,
    floor,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from quotelens.session import materialize, rows_per_task, repartition_evenly

# monotonically_increasing_id stores the row index in this many low bits, and the partition ID in the bits above.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_col`` if given.

    Spark applies the window group limit in every task before the shuffle, so skewed groups are truncated early.
    """
    row_number_col = rank_col or "_position"
    ranked = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(row_number_col) <= count).drop("_position")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order as the bigint column ``output_col``, using one shuffle."""
    # The source partition ID breaks ties, so rows with equal sort keys can be split across range partitions.
    ranged = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
    )
    indexed = ranged.sortWithinPartitions(*order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    indexed = materialize(indexed, in_order=True)
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    row_index = F.col("_place") % (1 << _ROW_BITS)
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = itertools.accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = expr(f"array({', '.join(f'{count}L' for count in offsets)})")[partition_id]
    return indexed.withColumn(output_col, offset + row_index).drop("_place")


def _windowed_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: str, cols: Sequence[str], lag_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "previous": lag(lag_col).over(window),
            **{
                f"{col}_before": coalesce(F.sum(col).over(preceding_window), lit(0))
                for col in cols
            },
            **{f"{col}_total": F.sum(col).over(full_window) for col in cols},
        }
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    cols: Sequence[str],
    max_group_size: float = math.inf,
) -> DataFrame:
    """Add ``<col>_before`` (sum over the group's preceding rows) and ``<col>_total`` (group sum) for each of ``cols``.

    ``previous`` is the preceding row's ``order_by`` value. Range partitioning is skipped if the caller's measured
    ``max_group_size`` fits in one task.
    """
    if max_group_size <= rows_per_task(df.sparkSession):
        return _windowed_running_sums(
            repartition_evenly(df, *keys), keys, order_by, cols, order_by
        )
    ranged = df.withColumn("_slice", spark_partition_id()).repartitionByRange(
        *keys, order_by, "_slice"
    )
    partitioned = materialize(ranged.withColumn("_slice", spark_partition_id()))
    subtotals = partitioned.groupBy(*keys, "_slice").agg(
        F.max(order_by).alias(order_by), *(F.sum(c).alias(c) for c in cols)
    )
    output_cols = [
        "previous",
        *(f"{col}_{suffix}" for col in cols for suffix in ("before", "total")),
    ]
    part_key = struct(*keys, "_slice").alias("_part")
    offsets = _windowed_running_sums(subtotals, keys, "_slice", cols, order_by).select(
        part_key, struct(*output_cols).alias("_carried")
    )
    return (
        _windowed_running_sums(
            partitioned.select("*", part_key).join(offsets, "_part"),
            ["_part"],
            order_by,
            cols,
            order_by,
        )
        .withColumns(
            {
                "previous": coalesce("previous", "_carried.previous"),
                **{
                    f"{col}_before": F.col(f"{col}_before")
                    + F.col(f"_carried.{col}_before")
                    for col in cols
                },
                **{f"{col}_total": F.col(f"_carried.{col}_total") for col in cols},
            }
        )
        .drop("_part", "_slice", "_carried")
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, weight_col: str
) -> DataFrame:
    """Add ``weight_before`` (total weight of the group's preceding rows) and ``weight_total`` (total group weight)."""
    renames = {
        f"{weight_col}_{suffix}": f"weight_{suffix}" for suffix in ("before", "total")
    }
    return (
        running_sums(df, keys, order_by, [weight_col])
        .withColumnsRenamed(renames)
        .drop("previous")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    *,
    interpolate: bool = True,
    count: str | None = None,
) -> DataFrame:
    """Return one row per group that has a non-null ``value_col``, with a quantile column for each named probability.

    The quantile of n values is at position ``probability * (n - 1)`` in ascending order. Between two positions it is
    interpolated linearly, or is the lower value if ``interpolate`` is false. ``count`` names an output column for n.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
    )
    weight_before = F.col("weight_before")

    def value_at(index: Column) -> Column:
        return F.max(when(weight_before <= index, F.col(value_col)))

    def quantile(probability: float) -> Column:
        position = (F.col("weight_total") - 1) * probability
        low = value_at(floor(position))
        high = value_at(ceil(position))
        if not interpolate:
            return low
        fraction = F.max(position - floor(position))
        return when(low == high, low).otherwise(low * (1 - fraction) + high * fraction)

    aggs = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    if count:
        aggs.insert(0, F.max("weight_total").alias(count))
    return (
        running_totals(histogram, keys, value_col, "_count").groupBy(*keys).agg(*aggs)
    )
