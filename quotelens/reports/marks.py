"""Reports that validate the desk's closing prices for internal consistency and against market data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    when,
)

from quotelens.functions.text import first_matching_label
from quotelens.operators.events import CONFIRMATION, COVER, TRADE
from quotelens.operators.joins import as_of_join, collect_distinct_days, explode_days
from quotelens.operators.ordering import exact_quantiles, top_n_per_group
from quotelens.operators.pricing import with_previous_mark
from quotelens.operators.universe import SECURITY_KEY, join_sectors
from quotelens.session import materialize

# Quote types that report a traded or executable price.
TRADE_BIASES = (TRADE, CONFIRMATION, COVER)


def price_challenges(sheet: DataFrame, per_sector: int = 25) -> DataFrame:
    """Return the top securities per sector by absolute difference between the bid and the color-implied bid."""
    gap_desc = F.abs("diff").desc()
    df = sheet.dropna(subset=["sector", "diff"])
    per_security = top_n_per_group(
        df, ["sector", "sec_id"], [gap_desc, desc("price_bid"), desc("new_bid_price")]
    )
    return top_n_per_group(
        per_security, ["sector"], [gap_desc, "sec_id"], per_sector, "review_position"
    ).select(
        "sector",
        "review_position",
        "sec_id",
        "bias",
        "message_id",
        "price_bid",
        "new_bid_price",
        "diff",
    )


def stale_mark_runs(marks: DataFrame, color: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` unchanged marks, with the ``color`` price range during each run."""
    window = Window.partitionBy("sec_id").orderBy("market_date")
    run_start = when(~col("mark").eqNullSafe(col("previous_mark")), col("market_date"))
    runs = materialize(
        marks.withColumn("first_date", F.max(run_start).over(window))
        .groupBy("sec_id", "first_date")
        .agg(
            F.max("market_date").alias("last_date"),
            F.max("mark").alias("mark"),
            count("*").alias("mark_days"),
        )
        .filter(col("mark_days") >= min_days)
    )
    color_stats = (
        as_of_join(
            color.select("sec_id", "quote_date", "px"),
            runs,
            "quote_date",
            "first_date",
            same_day=True,
        )
        .filter("quote_date <= last_date")
        .groupBy("sec_id", "first_date")
        .agg(
            count("*").alias("color_days"),
            F.min("px").alias("low_px"),
            F.max("px").alias("high_px"),
        )
    )
    return runs.join(color_stats, ["sec_id", "first_date"], "left").fillna(
        {"color_days": 0}
    )


def missing_marks(
    prices: DataFrame, approved: DataFrame, close_batch: str = "EOD"
) -> DataFrame:
    """Find approved securities and pricing days without exactly one valid closing price, labeled by ``problem``."""
    closes = prices.filter(col("batch") == close_batch)
    bid, ask = col("price_bid"), col("price_ask")
    problem_conditions = {
        "INCOMPLETE": bool_or(bid.isNull() | ask.isNull()),
        "CONFLICT": (F.min(bid) != F.max(bid)) | (F.min(ask) != F.max(ask)),
        "CROSSED": F.max(bid) > F.max(ask),
        "REPEATED": count("*") > 1,
    }
    check_results = closes.groupBy(*SECURITY_KEY, "market_date").agg(
        first_matching_label(problem_conditions, "SOUND").alias("problem"),
        count("*").alias("price_rows"),
    )
    return (
        approved.select(
            *SECURITY_KEY,
            explode_days(collect_distinct_days(closes, "market_date")).alias(
                "market_date"
            ),
        )
        .join(check_results, [*SECURITY_KEY, "market_date"], "left")
        .fillna({"problem": "ABSENT", "price_rows": 0})
        .filter(col("problem") != "SOUND")
    )


def point_in_time_color(marks: DataFrame, color: DataFrame) -> DataFrame:
    """Join each mark to the latest ``color`` quoted on or before its date, and add the color's age in days."""
    daily_marks = marks.select("sec_id", "market_date", "mark")
    color_series = color.select("sec_id", "quote_date", "px", "bias", "source_name")
    joined = as_of_join(
        daily_marks, color_series, "market_date", "quote_date", same_day=True
    )
    return joined.withColumn("age_days", datediff("market_date", "quote_date"))


def mark_backtest(
    trades: DataFrame,
    marks: DataFrame,
    universe: DataFrame,
    keys: Sequence[str] = ("sector", "bias"),
) -> DataFrame:
    """Summarize the absolute error between matched ``trades`` and the previous close, grouped by ``keys``."""
    marked = with_previous_mark(
        materialize(trades.select("quote_id", "sec_id", "quote_date", "bias", "price")),
        marks,
    )
    errors = materialize(
        join_sectors(marked, universe).selectExpr(*keys, "abs(price - mark) AS error")
    )
    error_stats = errors.groupBy(*keys).agg(
        count("*").alias("trade_count"),
        count("error").alias("marked_count"),
        count_if(col("error") <= 1).alias("within_one_count"),
        avg("error").alias("mean_error"),
    )
    return error_stats.join(
        exact_quantiles(errors, keys, "error", {"median_error": 0.5}),
        list(keys),
        "left",
    )
