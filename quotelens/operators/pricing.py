"""Desk prices, and the pricing sheet that compares them with market color."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lag, lit, struct, when

from quotelens.functions.text import blank_to_null
from quotelens.operators.aliases import validated_tickers
from quotelens.operators.history import color_on_market_date
from quotelens.operators.joins import as_of_join, skew_join, salted_join
from quotelens.operators.layout import SheetField, build_sheet_columns
from quotelens.operators.picking import SECURITY_DAY
from quotelens.operators.universe import SECURITY_KEY

# The sheet fields that are copied from the security's stored color.
_COLOR_FIELDS = (
    "comment_text",
    "message_id",
    "bias",
    "source_name",
    "quote_date",
    "last_color",
    "last_bias",
    "last_date",
)


def join_prices(prices: DataFrame, securities: DataFrame) -> DataFrame:
    """Inner join ``securities`` to their price rows, preserving duplicates.

    Callers should add any per-security columns first, so that the prices are joined only once.
    """
    joined = salted_join(
        prices, securities, SECURITY_KEY, "inner", spread_by="price_bid"
    )
    return joined.select(*dict.fromkeys(securities.columns + prices.columns))


def price_snapshot(prices: DataFrame, pricing_date: date, batch: str) -> DataFrame:
    """Filter prices to one date and batch."""
    return prices.filter((col("market_date") == pricing_date) & (col("batch") == batch))


def with_ticker(
    df: DataFrame, instrument_ids: DataFrame, counted_on: DataFrame | None = None
) -> DataFrame:
    """Left join validated tickers on sec_id, repeating each row per ticker. Unmatched rows get a null ticker."""
    tickers = validated_tickers(instrument_ids).select("sec_id", "ticker")
    return skew_join(df, [tickers], "sec_id", "left", counted_on)


def overlay_color(securities: DataFrame, color: DataFrame) -> DataFrame:
    """Add each security's row from ``get_current_and_last_color``, if any, as the struct column ``color``."""
    return securities.join(
        color.select("sec_id", struct("px", *_COLOR_FIELDS).alias("color")),
        "sec_id",
        "left",
    )


def implied_bid(px: Column, bias: Column) -> Column:
    """Return the bid implied by market color. Offers are converted by subtracting the desk's bid-ask spread."""
    return when(bias == "OFFER", (px - col("price_ask")) + col("price_bid")).otherwise(
        px
    )


def build_pricing_sheet(snapshot: DataFrame, layout: Sequence[SheetField]) -> DataFrame:
    """Select the ``layout`` fields from price rows that include the ``overlay_color`` struct and all formula inputs.

    new_dm is left null for analysts to fill in.
    """
    new_bid = implied_bid(col("color.px"), col("color.bias"))
    computed = {
        **{name: col(f"color.{name}") for name in _COLOR_FIELDS},
        "new_bid_price": new_bid,
        "diff": col("price_bid") - new_bid,
        "new_dm": lit(None).cast("double"),
    }
    return snapshot.select(
        *build_sheet_columns(layout, snapshot.drop("color"), computed)
    )


def build_sheet_archive(prices: DataFrame) -> DataFrame:
    """Build the sheet's price and color columns as of each row's market_date.

    ``prices`` must include the columns added by ``with_first_row_per_run``.
    """
    new_bid = implied_bid(col("px"), col("bias"))
    return color_on_market_date(prices).select(
        *SECURITY_KEY,
        "market_date",
        blank_to_null(col("batch")).alias("batch"),
        "sector",
        "price_bid",
        "price_ask",
        "message_id",
        "bias",
        new_bid.alias("new_bid_price"),
        (col("price_bid") - new_bid).alias("diff"),
        "last_color",
        "last_bias",
        "last_date",
    )


def closing_marks(
    prices: DataFrame, approved: DataFrame, close: str = "EOD", midday: str = "MID"
) -> DataFrame:
    """Return the highest closing bid as ``mark`` per approved sec_id and day, with moves since last close and midday."""
    batch, bid = col("batch"), col("price_bid")
    date_window = Window.partitionBy("sec_id").orderBy("market_date")
    previous_mark = lag("mark").over(date_window)
    # Joining on sec_id alone lets the join, the aggregation across ID types and the window share one shuffle.
    id_types = approved.groupBy("sec_id").agg(
        collect_set("sec_id_type").alias("id_types")
    )
    return (
        prices.groupBy(*SECURITY_KEY, "market_date")
        .agg(
            F.max(when(batch == close, bid)).alias("mark"),
            F.max(when(batch == midday, bid)).alias("midday"),
        )
        .repartition("sec_id")
        .join(id_types, "sec_id")
        .filter("array_contains(id_types, sec_id_type)")
        .groupBy("sec_id", "market_date")
        .agg(F.max("mark").alias("mark"), F.max("midday").alias("midday"))
        .filter(col("mark").isNotNull())
        .select(
            "sec_id",
            "market_date",
            "mark",
            lag("market_date").over(date_window).alias("previous_date"),
            previous_mark.alias("previous_mark"),
            (col("mark") - previous_mark).alias("day_move"),
            (col("mark") - col("midday")).alias("intraday_move"),
        )
    )


def with_previous_mark(matched: DataFrame, marks: DataFrame) -> DataFrame:
    """Add ``mark_date`` and ``mark`` from the security's last close before the quote date, or nulls if none exists."""
    days = matched.select(*SECURITY_DAY).distinct()
    series = marks.selectExpr("sec_id", "market_date AS mark_date", "mark")
    previous_marks = as_of_join(days, series, "quote_date", "mark_date", same_day=False)
    return salted_join(
        matched, previous_marks, SECURITY_DAY, "inner", spread_by="quote_id"
    )
