"""Validation and filtering of the raw quote feed. Every step is row-wise and supports batch and streaming input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nvl2

from quotelens.functions.dates import timestamp_ntz_literal, lookback_bounds
from quotelens.functions.text import first_matching_label
from quotelens.settings import ColorRules


def _rejection_conditions(rules: ColorRules) -> dict[str, Column]:
    owner = col("quote_owner")
    contributor = col("contributor")
    return {
        "NO_TIME": col("quote_time").isNull(),
        "OWNER": owner.isNull() | (owner == rules.test_owner),
        "CONTRIBUTOR": contributor.isNull() | contributor.isin(*rules.blocked),
        "NO_PRICE": col("price_bid").isNull() & col("price_ask").isNull(),
    }


def rejection_reason(rules: ColorRules) -> Column:
    """Return the first check a quote fails (NO_TIME, OWNER, CONTRIBUTOR or NO_PRICE), or null for a valid quote."""
    return first_matching_label(_rejection_conditions(rules))


def with_defaults(quotes: DataFrame, rules: ColorRules) -> DataFrame:
    """Add quote_date, price (the bid, else the ask) and tainted, and infer a missing bias from the side quoted."""
    side = nvl2("price_bid", lit("BID"), lit("OFFER"))
    return quotes.withColumns(
        {
            "bias": coalesce("bias", side),
            "quote_date": col("quote_time").cast("date"),
            "price": coalesce("price_bid", "price_ask"),
            "tainted": col("contributor").isin(*rules.tainted),
        }
    )


def eligible_quotes(quotes: DataFrame, rules: ColorRules) -> DataFrame:
    """Return the quotes that pass validation, with defaults filled in."""
    for is_rejected in _rejection_conditions(rules).values():
        quotes = quotes.filter(~is_rejected)
    return with_defaults(quotes, rules)


def rejected_quotes(quotes: DataFrame, rules: ColorRules) -> DataFrame:
    """Return the quotes that fail validation, each with its rejection ``reason``."""
    return quotes.withColumn("reason", rejection_reason(rules)).filter(
        col("reason").isNotNull()
    )


def unused_quotes(
    quotes: DataFrame, matched: DataFrame, rules: ColorRules
) -> DataFrame:
    """Return the quotes absent from ``matched``, each with its ``reason``: the failed check, or else UNMATCHED."""
    reason = coalesce(rejection_reason(rules), lit("UNMATCHED"))
    return quotes.withColumn("reason", reason).join(
        matched.select("quote_id"), "quote_id", "left_anti"
    )


def filter_lookback_window(
    quotes: DataFrame, run_date: date, lookback_days: int
) -> DataFrame:
    """Filter quotes to the run's lookback window, including both bounding midnights. Prunes any date partitions."""
    start, end = lookback_bounds(run_date, lookback_days)
    if "quote_date" in quotes.columns:
        quotes = quotes.filter(col("quote_date").between(start.date(), end.date()))
    return quotes.filter(
        col("quote_time").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )
