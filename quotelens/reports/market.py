"""Market reports aggregated from dealer quotes and desk prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    expr,
    floor,
    grouping,
    lag,
    lead,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from quotelens.functions.dates import week_start
from quotelens.functions.text import first_matching_label
from quotelens.operators.events import CONFIRMATION, COVER, TALK, TRADE
from quotelens.operators.joins import salted_join
from quotelens.operators.ordering import exact_quantiles, top_n_per_group
from quotelens.operators.picking import SECURITY_DAY
from quotelens.operators.universe import join_sectors
from quotelens.session import materialize

# Quote types that represent a dealer's own price.
DEALER_BIASES = ("BID", "MARKET", "BUYER", "OFFER")

# Wide-format attribute columns required by the manager summary.
BOOK_ATTRIBUTES = ("collateral_manager", "current_sp_rating", "current_tranche_balance")

_MAX_WAL_YEARS = 10


def _latest_first() -> list[Column]:
    return [desc("quote_time"), desc("quote_id")]


def best_bid_offer(dealer_quotes: DataFrame) -> DataFrame:
    """Return the best bid and ask per security and day, and flag crossed markets.

    Only each dealer's latest matched quote is considered.
    """
    bid, ask = col("price_bid"), col("price_ask")
    return (
        top_n_per_group(dealer_quotes, [*SECURITY_DAY, "contributor"], _latest_first())
        .groupBy(*SECURITY_DAY)
        .agg(
            count("*").alias("dealer_count"),
            F.max(when(bid > 0, bid)).alias("best_bid"),
            F.min(when(bid > 0, struct(-bid, "contributor")))["contributor"].alias(
                "bid_dealer"
            ),
            F.min(when(ask > 0, ask)).alias("best_ask"),
            F.min(when(ask > 0, struct(ask, "contributor")))["contributor"].alias(
                "ask_dealer"
            ),
        )
        .withColumn("crossed", expr("coalesce(best_bid > best_ask, false)"))
    )


def auction_results(matched_quotes: DataFrame) -> DataFrame:
    """Compare the latest auction cover per security and day with the price talk range up to the cover time."""
    quotes = materialize(
        matched_quotes.select(*SECURITY_DAY, "quote_id", "quote_time", "bias", "price")
    )
    covers = top_n_per_group(
        quotes.filter(col("bias") == COVER), SECURITY_DAY, _latest_first()
    ).selectExpr(
        *SECURITY_DAY,
        "quote_id AS cover_quote_id",
        "price AS cover_price",
        "quote_time AS cover_time",
    )
    talk_stats = (
        salted_join(
            quotes.filter(col("bias") == TALK),
            covers,
            SECURITY_DAY,
            "inner",
            spread_by="quote_id",
        )
        .filter("quote_time <= cover_time")
        .groupBy(*SECURITY_DAY)
        .agg(
            count("*").alias("talk_count"),
            F.min("price").alias("talk_low"),
            F.max("price").alias("talk_high"),
        )
    )
    label_conditions = {
        "NO_TALK": col("talk_count") == 0,
        "ABOVE": col("cover_price") > col("talk_high"),
        "BELOW": col("cover_price") < col("talk_low"),
    }
    return (
        covers.drop("cover_time")
        .join(talk_stats, list(SECURITY_DAY), "left")
        .fillna({"talk_count": 0})
        .withColumn("versus_talk", first_matching_label(label_conditions, "WITHIN"))
    )


def rolling_liquidity(matched_quotes: DataFrame, period_days: int = 7) -> DataFrame:
    """Compute exact rolling counts of quotes, dealers, active days and trades per security and quote date.

    Distinct dealers are counted without collecting a set. Each day a dealer quotes opens an interval that closes
    when that day leaves the trailing window or the dealer quotes again. Emitting +1 at the start and -1 at the end
    of each interval turns the distinct count into a running sum.
    """
    dealer_days = matched_quotes.groupBy(*SECURITY_DAY, "contributor").agg(
        count("*").alias("quotes"),
        count_if(col("bias").isin(TRADE, CONFIRMATION)).alias("trades"),
    )
    next_quote_date = lead("quote_date").over(
        Window.partitionBy("sec_id", "contributor").orderBy("quote_date")
    )
    interval_events_sql = (
        "inline(array(struct(quote_date, quotes, trades, 1 AS dealers),"
        " struct(until AS quote_date, 0L AS quotes, 0L AS trades, -1 AS dealers)))"
    )
    daily_totals = (
        dealer_days.withColumn(
            "until", least(next_quote_date, date_add("quote_date", period_days))
        )
        .selectExpr("sec_id", interval_events_sql)
        .groupBy(*SECURITY_DAY)
        .agg(*(F.sum(name).alias(name) for name in ("quotes", "trades", "dealers")))
    )
    security_window = Window.partitionBy("sec_id").orderBy(unix_date("quote_date"))
    trailing_window = security_window.rangeBetween(1 - period_days, Window.currentRow)
    counts = {
        "quote_count": F.sum("quotes").over(trailing_window),
        "dealer_count": F.sum("dealers").over(security_window),
        "active_days": count_if(col("quotes") > 0).over(trailing_window),
        "trade_count": F.sum("trades").over(trailing_window),
    }
    return (
        daily_totals.withColumns(counts)
        .filter(col("quotes") > 0)
        .select(*SECURITY_DAY, *counts)
    )


def spread_curve(enriched: DataFrame, currency: str) -> DataFrame:
    """Compute exact quartiles of the selected bid spreads by week, original rating and whole years of average life."""
    points = enriched.filter((col("currency") == currency) & (col("wal") >= 0)).select(
        week_start(col("quote_date")).alias("week_start"),
        "orig_best_rating",
        floor(least("wal", lit(_MAX_WAL_YEARS))).cast("int").alias("wal_years"),
        "spread_bid",
    )
    quartiles = {"spread_p25": 0.25, "spread_p50": 0.5, "spread_p75": 0.75}
    keys = ["week_start", "orig_best_rating", "wal_years"]
    return exact_quantiles(points, keys, "spread_bid", quartiles, count="color_count")


def sector_color_moves(
    color: DataFrame, universe: DataFrame, max_gap_days: int = 7
) -> DataFrame:
    """Count up, down and flat color moves per sector and day, and compute the median move.

    Each move is measured against the security's previous color, if that is at most ``max_gap_days`` old.
    """
    window = Window.partitionBy("sec_id").orderBy("quote_date")
    is_recent = datediff("quote_date", lag("quote_date").over(window)) <= max_gap_days
    changes = color.withColumn(
        "move", when(is_recent, col("px") - lag("px").over(window))
    ).dropna(subset="move")
    keys = ["sector", "quote_date"]
    move = col("move")
    moves = materialize(join_sectors(changes, universe).select(*keys, "move"))
    counts = moves.groupBy(*keys).agg(
        count_if(move > 0).alias("up_count"),
        count_if(move < 0).alias("down_count"),
        count_if(move == 0).alias("flat_count"),
    )
    return counts.join(
        exact_quantiles(moves, keys, "move", {"median_move": 0.5}, interpolate=False),
        keys,
    )


def manager_rating_summary(book: DataFrame) -> DataFrame:
    """Roll up price rows by manager and rating (level 0), by manager (1) and to a grand total (2).

    ``book`` must include the ``BOOK_ATTRIBUTES`` columns.
    """
    balance = col("current_tranche_balance")
    bid = col("price_bid")
    priced_balance = when(bid.isNotNull() & (balance > 0), balance)
    per_security = book.groupBy(
        "sec_id",
        coalesce("collateral_manager", lit("UNKNOWN")).alias("manager"),
        coalesce("current_sp_rating", lit("UNKNOWN")).alias("rating"),
    ).agg(
        count("*").alias("price_rows"),
        F.sum(priced_balance).alias("balance"),
        F.sum(priced_balance * bid).alias("value"),
    )
    return (
        per_security.rollup("manager", "rating")
        .agg(
            (grouping("manager") + grouping("rating")).cast("int").alias("total_level"),
            F.sum("price_rows").alias("row_count"),
            count("*").alias("security_count"),
            F.sum("balance").alias("priced_balance"),
            (F.sum("value") / F.sum("balance")).alias("weighted_bid"),
        )
        .fillna("ALL", ["manager", "rating"])
        .select(
            "total_level",
            "manager",
            "rating",
            "row_count",
            "security_count",
            "priced_balance",
            "weighted_bid",
        )
    )
