"""Single-pass approximate aggregations using mergeable sketches of fixed size per group, regardless of quote volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
)

from quotelens.operators.universe import join_sectors

# A quantile's relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 5000

# 2^14 HyperLogLog buckets give a distinct count with a standard error of 0.8%.
_DISTINCT_LOG_BUCKETS = 14

# Tracking this many items keeps each item's count error below 0.04% of the row count.
_TRACKED_ITEMS = 10_000


def price_quantiles(
    matched: DataFrame, universe: DataFrame, band: tuple[float, float]
) -> DataFrame:
    """Return approximate p01, p50 and p99 prices and the exact count of quotes outside the band, per sector and day."""
    quantiles = {"price_p01": 0.01, "price_p50": 0.5, "price_p99": 0.99}
    estimates = percentile_approx("price", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        join_sectors(matched, universe)
        .groupBy("sector", "quote_date")
        .agg(
            count("*").alias("quote_count"),
            count_if(~col("price").between(*band)).alias("outside_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def dealer_breadth(eligible: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct CUSIPs quoted by each dealer."""
    cumulative_window = Window.partitionBy("contributor").orderBy("quote_date")
    return (
        eligible.filter(col("cusip").isNotNull())
        .groupBy("contributor", "quote_date")
        .agg(
            count("*").alias("quote_count"),
            hll_sketch_agg("cusip", _DISTINCT_LOG_BUCKETS).alias("sketch"),
        )
        .withColumn("day_cusips", hll_sketch_estimate("sketch"))
        .withColumn(
            "cusips_to_date",
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)),
        )
        .drop("sketch")
    )


def most_quoted(eligible: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Estimate which CUSIPs account for at least ``min_share`` of a day's quotes.

    The threshold is set 10% below ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    top_cusips = expr(
        f"approx_top_k(cusip, {int(1 / threshold) + 1}, {_TRACKED_ITEMS})"
    )
    return (
        eligible.filter(col("cusip").isNotNull())
        .groupBy("quote_date")
        .agg(count("*").alias("day_quotes"), top_cusips.alias("leaders"))
        .select("quote_date", "day_quotes", inline("leaders"))
        .filter(col("count") >= threshold * col("day_quotes"))
        .selectExpr(
            "quote_date", "item AS cusip", "day_quotes", "count AS estimated_quotes"
        )
    )
