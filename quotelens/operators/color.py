"""Build color records from daily picks: filter by price band and currency, rank, and select the best per run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    when,
)

from quotelens.functions.text import TICKER_PARTS, join_ticker, map_values
from quotelens.operators.history import RECORD_COLUMNS
from quotelens.operators.joins import skew_join
from quotelens.operators.ordering import top_n_per_group, number_rows
from quotelens.session import materialize
from quotelens.settings import ColorRules

# Columns of a picked quote that are needed to build a color record.
RECORD_INPUTS = (
    "message_id",
    "contributor",
    "bias",
    "price_bid",
    "price_ask",
    *TICKER_PARTS,
)

# Default rating score for unrated securities.
UNRATED = "100"


def normalized_bias() -> Column:
    """Return the quote's bias with the bid synonyms MARKET and BUYER normalized to BID."""
    return when(col("bias").isin("MARKET", "BUYER"), "BID").otherwise(col("bias"))


def two_sided_bias() -> Column:
    """Return MARKET for a bid with a non-zero ask, and ``normalized_bias`` otherwise."""
    return when(
        (normalized_bias() == "BID") & (col("price_ask") != 0), "MARKET"
    ).otherwise(normalized_bias())


def with_rating_and_currency(
    picks: DataFrame, ratings: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return one row per pick and distinct (``orig_best_rating``, ``currency``) pair of its security."""
    defaults = {"orig_best_rating": UNRATED}
    lookups = [ratings.fillna(defaults).distinct(), currencies]
    return skew_join(materialize(picks), lookups, "sec_id", "left").fillna(defaults)


def enrich_picks(
    picks: DataFrame, ratings: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Apply ``with_rating_and_currency``, add the ticker as quoted and normalize the bias."""
    enriched = with_rating_and_currency(picks, ratings, currencies)
    return enriched.withColumns({"ticker": join_ticker(), "bias": normalized_bias()})


def build_security_flags(
    approved: DataFrame, currencies: DataFrame, rules: ColorRules
) -> DataFrame:
    """Return one row per approved sec_id with ``banded`` (all its sectors have a price band) and ``in_currency``."""
    is_banded = coalesce(col("sector").isin(*rules.banded_sectors), lit(False))
    in_currency = currencies.filter(col("currency") == rules.currency)
    return (
        approved.select(
            "sec_id", is_banded.alias("banded"), lit(False).alias("in_currency")
        )
        .unionByName(
            in_currency.selectExpr("sec_id", "true AS banded", "true AS in_currency")
        )
        .groupBy("sec_id")
        .agg(
            bool_and("banded").alias("banded"),
            bool_or("in_currency").alias("in_currency"),
        )
    )


def flag_outliers(
    picks: DataFrame,
    security_flags: DataFrame,
    rules: ColorRules,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``outlier`` (a banded security's price is out of band) and ``passing_days`` (its count of non-outlier days).

    Days are counted per sec_id and ``group_cols``.
    """
    passing_price = when(~col("outlier"), col("price"))
    return (
        picks.join(security_flags, "sec_id")
        .withColumn("outlier", col("banded") & ~col("price").between(*rules.band))
        .withColumn(
            "passing_days",
            count(passing_price).over(Window.partitionBy("sec_id", *group_cols)),
        )
    )


def accepted_color(
    picks: DataFrame,
    security_flags: DataFrame,
    rules: ColorRules,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return color records for securities in the desk's currency that pass the price band check.

    The check applies per security, not per day: if any day passes, all of its days are kept, including outliers.
    """
    return (
        flag_outliers(picks, security_flags.filter("in_currency"), rules, group_cols)
        .filter(col("passing_days") > 0)
        .withColumn("bias", two_sided_bias())
        .select(
            "sec_id",
            *group_cols,
            "quote_date",
            "message_id",
            join_ticker().alias("ticker"),
            coalesce("price_bid", lit(0.0)).alias("bid"),
            coalesce("price_ask", lit(0.0)).alias("ask"),
            col("price").alias("px"),
            "bias",
            col("contributor").alias("source_name"),
            map_values(col("bias"), rules.bias_rank).alias("bias_rank"),
            "outlier",
        )
    )


def _best_color_order() -> list[Column]:
    return [asc_nulls_last("bias_rank"), desc("quote_date"), desc("px")]


def select_best_color(records: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Select the history row to add per security and run_date: the best-ranked record, with ties going to the latest.

    ``group_cols`` distinguishes multiple runs on the same day.
    """
    best = top_n_per_group(
        records, ["sec_id", *group_cols, "run_date"], _best_color_order()
    )
    return best.withColumn("comment_text", lit(None).cast("string")).select(
        "sec_id", *group_cols, *RECORD_COLUMNS
    )


def build_blotter(color: DataFrame) -> DataFrame:
    """Rank one run's color records from most to least reliable, as ``blotter_position``."""
    ranked = number_rows(color, [*_best_color_order(), "sec_id"], "blotter_position")
    return ranked.select("sec_id", "blotter_position", *RECORD_COLUMNS)
