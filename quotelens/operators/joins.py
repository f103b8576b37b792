"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    xxhash64,
)

from quotelens.session import (
    broadcast_bytes,
    materialize,
    rows_per_task,
    shuffle_partitions,
    repartition_evenly,
)

# Keys are counted in hash buckets, with enough buckets to isolate a hot key.
_BUCKETS_PER_PARTITION = 4
_BUCKET_RANGE = (256, 65_536)

# Bloom filter sizing: target keys per 64-bit word, and the memory used by each broadcast word.
_KEYS_PER_WORD = 8
_BYTES_PER_WORD = 64


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its ``row_count`` rows fit in one task."""
    return broadcast(df) if row_count <= rows_per_task(df.sparkSession) else df


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is absent from the materialized ``lookup_df``, without shuffling ``df``.

    Uses a single-hash Bloom filter capped at the session's broadcast threshold. There are no false negatives, but
    hash collisions cause false positives, so an exact join must follow.
    """
    max_words = broadcast_bytes(df.sparkSession) // _BYTES_PER_WORD
    if not max_words:
        return df
    num_words = 1 << min(
        (lookup_df.count() // _KEYS_PER_WORD).bit_length(), max_words.bit_length() - 1
    )
    key_hash = f"xxhash64(CAST({key} AS {df.schema[key].dataType.simpleString()}))"
    word = f"(shiftright({key_hash}, 6) & {num_words - 1})"
    bit = f"shiftleft(1L, int({key_hash} & 63))"
    bloom_df = materialize(
        lookup_df.groupBy(expr(f"{word} AS _word")).agg(expr(f"bit_or({bit}) AS _bits"))
    )
    return df.join(
        broadcast(bloom_df), expr(f"_word = {word} AND (_bits & {bit}) <> 0")
    ).drop("_word", "_bits")


class KeySalter:
    """Salts the hot keys of a DataFrame to spread their join across tasks.

    Spark's built-in skew join measures compressed bytes, so it misses hot keys whose rows compress well. This class
    instead counts keys in a fixed number of hash buckets in one pass. Rows in an oversized bucket are salted by
    ``spread_by`` and their source partition ID, which is reproducible on task retry. If there are no hot keys, both
    sides are unchanged. If ``df`` is expensive to compute, pass a materialized DataFrame with the same keys as
    ``counted_on`` to count instead; it may be pre-aggregated, with row counts in a ``key_rows`` column.

    Attributes:
        rows: The input DataFrame, with a salt column if needed.
        keys: The join keys, including any salt column.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        counted_on: DataFrame | None = None,
    ) -> None:
        self.rows, self.keys = df, list(keys)
        self._types = {key: df.schema[key].dataType.simpleString() for key in keys}
        self._slices = _salt_count_per_key(
            df if counted_on is None else counted_on, keys
        )
        if self._slices is not None:
            self.rows = df.withColumn(
                "_slice", pmod(xxhash64(spread_by, spark_partition_id()), self._slices)
            )
            self.keys.append("_slice")

    def repeat(self, other: DataFrame) -> DataFrame:
        """Replicate the hot-key rows on the other side of the join, once per salt value."""
        if any(
            other.schema[key].dataType.simpleString() != dtype
            for key, dtype in self._types.items()
        ):
            raise TypeError(
                "the keys must have the same types on both sides, or they would hash to different buckets"
            )
        if self._slices is None:
            return other
        return other.withColumn("_slice", explode(sequence(lit(0), self._slices - 1)))


def _salt_count_per_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    spark = df.sparkSession
    min_buckets, max_buckets = _BUCKET_RANGE
    num_buckets = min(
        max(_BUCKETS_PER_PARTITION * shuffle_partitions(spark), min_buckets),
        max_buckets,
    )
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    sizes = dict(
        df.groupBy(bucket)
        .agg(F.sum("key_rows") if "key_rows" in df.columns else count("*"))
        .collect()
    )
    rows_per_salt = max(rows_per_task(spark), 2 * sum(sizes.values()) / num_buckets)
    hot = [
        f"{index}L, {math.ceil(size / rows_per_salt)}L"
        for index, size in sizes.items()
        if size > rows_per_salt
    ]
    return (
        coalesce(try_element_at(expr(f"map({', '.join(hot)})"), bucket), lit(1))
        if hot
        else None
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join, salting the hot keys of ``df`` with ``KeySalter``."""
    salter = KeySalter(df, keys, spread_by, counted_on)
    return salter.rows.join(salter.repeat(lookup_df), salter.keys, how).drop("_slice")


def _find_skewed_keys(sides: Sequence[DataFrame], key: str) -> DataFrame:
    """Return keys whose join output is too large for one task, with ``rows`` per side and the ``tasks`` needed."""
    tagged = (df.select(key, lit(side).alias("side")) for side, df in enumerate(sides))
    counts = array(*(count_if(col("side") == side) for side in range(len(sides)))).cast(
        "array<double>"
    )
    output_rows = " * ".join(
        ["rows[0]", *(f"greatest(rows[{side}], 1)" for side in range(1, len(sides)))]
    )
    num_tasks = expr(f"ceil({output_rows} / {rows_per_task(sides[0].sparkSession)})")
    key_counts = reduce(DataFrame.union, tagged).groupBy(key).agg(counts.alias("rows"))
    return key_counts.withColumn("tasks", num_tasks).filter("tasks > 1")


def _grid_join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Salt each skewed key on both sides, and join every pair of salt values as a separate grid cell."""
    n_left = "bigint(least(rows[0], tasks, ceil(sqrt(tasks * rows[0] / greatest(rows[1], 1)))))"
    grids = _find_skewed_keys([left, right], key).selectExpr(
        key, f"array({n_left}, ceil(tasks / {n_left})) AS _grid"
    )
    grids = materialize(grids)
    grids = broadcast_if_small(grids, grids.count())

    def partition_by_cell(df: DataFrame, side: int) -> DataFrame:
        own_salts, other_salts = (
            coalesce(col("_grid")[index], lit(1)) for index in (side, 1 - side)
        )
        cells = df.join(grids, key, "left").select(
            "*",
            pmod(xxhash64(*df.columns, spark_partition_id()), own_salts).alias(
                f"_slice{side}"
            ),
            explode(sequence(lit(0), other_salts - 1)).alias(f"_slice{1 - side}"),
        )
        # Assign a key's cells to tasks round-robin; hashing would give some tasks several times their share.
        offset = F.hash(col(key).cast(grids.schema[key].dataType))
        task_id = pmod(
            offset + expr("_slice0 * coalesce(_grid[1], 1) + _slice1"), lit(num_tasks)
        )
        return cells.withColumn("_task", task_id.cast("int")).repartitionById(
            num_tasks, "_task"
        )

    cell = ["_task", "_slice0", "_slice1"]
    num_tasks = shuffle_partitions(left.sparkSession)
    joined = partition_by_cell(left, 0).join(
        partition_by_cell(right, 1).withColumnRenamed("_grid", "_met"),
        [key, *cell],
        how,
    )
    # A key is salted on the right only if it has rows there, so an empty right cell does not make a left row unmatched.
    return joined.filter("_met IS NOT NULL OR coalesce(_grid[1], 1) = 1").drop(
        "_grid", "_met", *cell
    )


def skew_join(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    key: str,
    how: str,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Run inner or left joins that may be skewed on any side, splitting each key according to its output size.

    All sides are counted in one pass. If ``df`` is expensive to compute, pass a DataFrame with at least as many rows
    per key as ``counted_on``.
    """
    no_skew = _find_skewed_keys(
        [df if counted_on is None else counted_on, *lookups], key
    ).isEmpty()
    for lookup in lookups:
        df = (
            df.join(lookup, key, how)
            if no_skew
            else _grid_join(materialize(df), materialize(lookup), key, how)
        )
    return df


def as_of_join(
    days: DataFrame,
    series: DataFrame,
    date_col: str,
    series_date_col: str,
    *,
    same_day: bool,
    key: str = "sec_id",
) -> DataFrame:
    """Join each row of ``days`` to the latest earlier ``series`` row for its key, with nulls if there is none.

    Both sides must have at most one row per key and day, so window size is bounded by the number of dates. With
    ``same_day``, a series row on the same date also matches.
    """
    value_cols = [name for name in series.columns if name != key]
    events = series.select(
        key, col(series_date_col).alias(date_col), struct(*value_cols).alias("_event")
    )
    is_event = col("_event").isNotNull()
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, is_event.desc() if same_day else is_event.asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        days.unionByName(events, allowMissingColumns=True)
        .withColumn("_latest", last("_event", ignorenulls=True).over(running_window))
        .filter(~is_event)
        .select(*days.columns, "_latest.*")
    )


def collect_distinct_days(df: DataFrame, date_col: str) -> list[date | None]:
    """Collect the distinct dates in a column. The result size is bounded by the date range, not the row count."""
    return [row[0] for row in df.select(date_col).distinct().collect()]


def explode_days(days: Sequence[date]) -> Column:
    """Return a generator column that produces one row for each of ``days``."""
    return explode(array(*map(lit, days)).cast("array<date>"))
