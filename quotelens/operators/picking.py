"""Selection of one quote per security and day: by confidence, then bias, then median price, then time.

The first three steps treat quotes with the same ranking columns and price identically, so these are aggregated into
one *price level* before sorting. Even a security with a third of all quotes then enters the window functions as one
row per price, and the last step's tie-break is already resolved within each level.

Filters record their name in ``dropped_by`` instead of removing levels, so the audit reports can reuse the same code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    least,
    lit,
    struct,
    when,
)

from quotelens.functions.text import map_values
from quotelens.operators.joins import broadcast_if_small, bloom_prefilter
from quotelens.operators.matching import AliasIndex
from quotelens.operators.ordering import running_totals
from quotelens.session import materialize, rows_per_task, repartition_evenly
from quotelens.settings import ColorRules

SECURITY_DAY = ("sec_id", "quote_date")
RANKING_COLUMNS = ("grade", "barred", "priority")

# With up to this many identifier combinations per security, a day's levels are merged and filtered in the same task.
_MAX_SPELLINGS = 1024


def with_ranking_columns(
    matched: DataFrame, rules: ColorRules, threshold_col: str | None = None
) -> DataFrame:
    """Add the columns used by the confidence and bias filters.

    ``grade`` is the confidence capped at the threshold; a null confidence gets the top grade. ``barred`` flags a
    tainted dealer's quote that does not meet the threshold. ``priority`` is the priority of the quote's bias. The
    threshold is ``rules.min_confidence``, unless ``threshold_col`` provides one per row.
    """
    threshold = col(threshold_col) if threshold_col else lit(rules.min_confidence)
    meets_threshold = coalesce(col("confidence") >= threshold, lit(False))
    return matched.withColumns(
        {
            "grade": least(col("confidence"), threshold),
            "barred": col("tainted") & ~meets_threshold,
            "priority": map_values(
                col("bias"), rules.bias_priority, rules.other_priority
            ),
        }
    )


def merge_levels(
    levels: DataFrame, keys: Sequence[str] = SECURITY_DAY, **aggs: Column
) -> DataFrame:
    """Merge price levels built from different sets of quotes. ``aggs`` are additional aggregate expressions."""
    aggs = {"copies": F.sum("copies"), "first": F.min("first"), **aggs}
    return levels.groupBy(*keys, *RANKING_COLUMNS, "price").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )


def _arrival_struct(extra_cols: Sequence[str]) -> Column:
    return struct("quote_time", "quote_id", *extra_cols)


def aggregate_price_levels(
    quotes: DataFrame,
    extra_cols: Sequence[str] = (),
    keys: Sequence[str] = SECURITY_DAY,
    **aggs: Column,
) -> DataFrame:
    """Aggregate quotes from ``with_ranking_columns`` into price levels.

    ``first`` holds each level's earliest quote, including its ``extra_cols``.
    """
    return merge_levels(
        quotes.withColumn("first", _arrival_struct(extra_cols)), keys, **aggs
    )


def _value_if_not_dropped(value_col: str) -> Column:
    return when(col("dropped_by").isNull(), col(value_col))


def _mark_dropped_unless(levels: DataFrame, keep: Column, step: str) -> DataFrame:
    return levels.withColumn("dropped_by", coalesce("dropped_by", when(~keep, step)))


def _full_day_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("price")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def confidence_filter(
    levels: DataFrame, keys: Sequence[str] = SECURITY_DAY
) -> DataFrame:
    """Step 1: keep levels with the day's highest grade. A barred quote can set that grade but is always dropped."""
    keep = (col("grade") == F.max("grade").over(_full_day_window(keys))) & ~col(
        "barred"
    )
    return levels.withColumn("dropped_by", when(~keep, "CONFIDENCE"))


def bias_filter(levels: DataFrame, keys: Sequence[str] = SECURITY_DAY) -> DataFrame:
    """Step 2: keep the remaining levels with the best bias priority."""
    best_priority = F.min(_value_if_not_dropped("priority")).over(
        _full_day_window(keys)
    )
    return _mark_dropped_unless(levels, col("priority") == best_priority, "BIAS")


def _mark_non_median_dropped(levels: DataFrame) -> DataFrame:
    imbalance = "2 * greatest(weight_before, weight_total - weight_before - copies) - weight_total"
    flagged = levels.withColumn(
        "middle", F.expr(f"dropped_by IS NULL AND {imbalance} <= 0")
    )
    return _mark_dropped_unless(flagged, F.expr(f"{imbalance} < 0"), "MEDIAN").drop(
        "weight_before", "weight_total"
    )


def median_filter(levels: DataFrame, keys: Sequence[str] = SECURITY_DAY) -> DataFrame:
    """Step 3: keep the level at the median price of the remaining levels, weighted by ``copies``.

    ``middle`` flags levels that hold a middle price. If two do, the median lies between them and both are dropped.
    """
    weight = F.sum(_value_if_not_dropped("copies"))
    window = _full_day_window(keys)
    before = weight.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("copies")
    return _mark_non_median_dropped(
        levels.withColumns(
            {"weight_before": before, "weight_total": weight.over(window)}
        )
    )


def select_earliest_quote(
    levels: DataFrame, keys: Sequence[str] = SECURITY_DAY
) -> DataFrame:
    """Step 4: select the earliest quote of the one remaining level, breaking ties by lowest quote_id."""
    return levels.filter(col("dropped_by").isNull()).select(*keys, "price", "first.*")


def _apply_filters_windowed(levels: DataFrame, keys: Sequence[str]) -> DataFrame:
    return median_filter(bias_filter(confidence_filter(levels, keys), keys), keys)


def _apply_filters_skewed(levels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter skewed groups: run steps 1 and 2 on distinct ranking values, and the median over range partitions."""
    rankings = levels.groupBy(*keys, *RANKING_COLUMNS).agg(
        F.min("price").alias("price")
    )
    filter_results = materialize(
        bias_filter(confidence_filter(rankings, keys), keys).drop("price")
    )
    flagged = levels.join(
        broadcast_if_small(filter_results, filter_results.count()),
        [*keys, *RANKING_COLUMNS],
    )
    weighted = flagged.withColumn(
        "_weight", coalesce(_value_if_not_dropped("copies"), lit(0))
    )
    return _mark_non_median_dropped(
        running_totals(weighted, keys, "price", "_weight")
    ).drop("_weight")


def _has_low_price_cardinality(source: DataFrame) -> bool:
    return source.agg(approx_count_distinct("price", rsd=0.1)).first()[
        0
    ] <= rows_per_task(source.sparkSession)


def _apply_filters_by_group_size(levels: DataFrame, keys: Sequence[str]) -> DataFrame:
    levels = materialize(levels)
    skewed_keys = materialize(
        levels.groupBy(*keys)
        .count()
        .filter(col("count") > rows_per_task(levels.sparkSession))
    )
    skewed_keys = broadcast_if_small(skewed_keys, skewed_keys.count())
    unskewed = _apply_filters_windowed(
        levels.join(skewed_keys, list(keys), "left_anti"), keys
    )
    return unskewed.unionByName(
        _apply_filters_skewed(levels.join(skewed_keys, list(keys), "left_semi"), keys)
    )


def apply_level_filters(
    levels: DataFrame, source: DataFrame, keys: Sequence[str] = SECURITY_DAY
) -> DataFrame:
    """Apply the confidence, bias and median filters in one shuffle and sort.

    Dealers quote in ticks, which bounds the number of levels per day. Price cardinality is checked on ``source``, which
    contains every ``price`` in ``levels`` and is cheaper to read. If it is too high, skewed groups are detected and
    split across tasks.
    """
    return (
        _apply_filters_windowed(levels, keys)
        if _has_low_price_cardinality(source)
        else _apply_filters_by_group_size(levels, keys)
    )


def daily_picks(
    eligible: DataFrame,
    index: AliasIndex,
    rules: ColorRules,
    extra_cols: Sequence[str] = (),
    keys: Sequence[str] = SECURITY_DAY,
) -> DataFrame:
    """Select at most one quote per security and day, returning its price, quote_time, quote_id and ``extra_cols``."""
    if index.is_broadcast:
        levels = aggregate_price_levels(
            with_ranking_columns(index.hits(eligible), rules), extra_cols, keys
        )
        return select_earliest_quote(apply_level_filters(levels, eligible, keys), keys)
    resolved = index.spellings(with_ranking_columns(eligible, rules), ["price"])
    is_low_cardinality = _has_low_price_cardinality(resolved.values)
    level_cols = [
        name for name in (*keys, *RANKING_COLUMNS, "price") if name != "sec_id"
    ]
    levels = resolved.merged_hits(
        level_cols, F.min(_arrival_struct(extra_cols)).alias("first")
    )
    if is_low_cardinality and resolved.most_per_security() <= _MAX_SPELLINGS:
        levels = repartition_evenly(levels, *keys)
    apply_filters = (
        _apply_filters_windowed if is_low_cardinality else _apply_filters_by_group_size
    )
    return select_earliest_quote(apply_filters(merge_levels(levels, keys), keys), keys)


def detailed_picks(
    eligible: DataFrame,
    index: AliasIndex,
    rules: ColorRules,
    detail_cols: Sequence[str],
    keys: Sequence[str] = SECURITY_DAY,
) -> DataFrame:
    """Select quotes like ``daily_picks``, optimized for callers that need many ``detail_cols``.

    When all quotes must be shuffled, the detail columns are left out of the shuffle, and a second scan fetches them
    for the selected quotes only. That scan deduplicates quotes by quote_time and quote_id.
    """
    if index.is_broadcast:
        return daily_picks(eligible, index, rules, detail_cols, keys)
    picks = materialize(daily_picks(eligible, index, rules, keys=keys))
    quotes = repartition_evenly(
        bloom_prefilter(eligible, picks, "quote_id").withColumn(
            "_quote", _arrival_struct(())
        ),
        "_quote",
    )
    details = quotes.groupBy("_quote").agg(
        F.min(struct(*detail_cols)).alias("_details")
    )
    return (
        picks.withColumn("_quote", _arrival_struct(()))
        .join(details, "_quote")
        .select(*picks.columns, "_details.*")
    )
