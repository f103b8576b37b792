"""Correlate quotes by time: match trades to their confirmations and sessionize auction messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from quotelens.functions.dates import period_start
from quotelens.operators.joins import salted_join

TRADE = "TRADE"
CONFIRMATION = "TRADE CONFIRM"
TALK = "BWIC TALK"
COVER = "BWIC COVER"
AUCTION_BIASES = ("BWIC", TALK, COVER, "BWIC REO")

# Join key between a trade and its confirmation.
DEAL_KEY = ("sec_id", "contributor", "price")


def match_trade_confirmations(
    matched_quotes: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return trades with ``confirm_quote_id`` and ``confirm_time`` of the deal's next confirmation within tolerance.

    This forward as-of join avoids pairing trades with every candidate. Each deal's distinct timestamps are scanned in
    descending order per period of length ``tolerance``, with confirmations replicated into the preceding period.
    """
    quote_time = col("quote_time")
    bias = col("bias")
    events = matched_quotes.groupBy(*DEAL_KEY, "quote_time").agg(
        bool_or(bias == TRADE).alias("traded"),
        F.min(when(bias == CONFIRMATION, col("quote_id"))).alias("confirm_quote_id"),
    )
    has_confirmation = col("confirm_quote_id").isNotNull()
    event_period = period_start(quote_time, tolerance)
    periods = when(
        has_confirmation, array(event_period, event_period - tolerance)
    ).otherwise(array(event_period))
    lookahead_window = Window.partitionBy(*DEAL_KEY, "period").orderBy(
        quote_time.desc()
    )
    next_confirmation = F.min(
        when(
            has_confirmation,
            struct(quote_time.alias("confirm_time"), "confirm_quote_id"),
        )
    ).over(lookahead_window)
    confirmed = (
        events.withColumn("period", explode(periods))
        .withColumn("next", next_confirmation)
        .filter(
            col("traded")
            & (col("period") == event_period)
            & (col("next.confirm_time") <= quote_time + tolerance)
        )
        .select(*DEAL_KEY, "quote_time", "next.confirm_quote_id", "next.confirm_time")
    )
    return salted_join(
        matched_quotes.filter(bias == TRADE),
        confirmed,
        [*DEAL_KEY, "quote_time"],
        "left",
        spread_by="quote_id",
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("quote_count").alias("quote_count"),
        F.sum("talk_count").alias("talk_count"),
        F.max("cover").alias("cover"),
    ]


def build_partial_sessions(auction_quotes: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate matched auction quotes per security and period of length ``gap``, which cannot span two sessions.

    The date range bounds the number of partial sessions per security. ``cover`` is the last cover quote, if any.
    """
    quote_time = col("quote_time")
    bias = col("bias")
    initial_values = {
        "first_time": quote_time,
        "last_time": quote_time,
        "quote_count": lit(1),
        "talk_count": (bias == TALK).cast("int"),
        "cover": when(bias == COVER, struct("quote_time", "quote_id", "price")),
    }
    by_period = auction_quotes.withColumns(initial_values).groupBy(
        "sec_id", period_start(quote_time, gap).alias("period")
    )
    return by_period.agg(*_session_aggregates()).drop("period")


def assign_session_ids(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Add a per-security ``session`` id that increments when inactivity between partial sessions exceeds ``gap``."""
    window = Window.partitionBy("sec_id").orderBy("first_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn("opens", col("first_time") > previous_end + gap)
        .withColumn("session", count_if("opens").over(window))
        .drop("opens")
    )


def merge_sessions(sessionized: DataFrame) -> DataFrame:
    """Aggregate to one row per session, keeping the partial session schema so it can be merged with later data."""
    return (
        sessionized.groupBy("sec_id", "session")
        .agg(*_session_aggregates())
        .drop("session")
    )
