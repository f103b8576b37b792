"""Queries for quote-based market analytics and for validating the desk's closing prices against the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelens.operators.attributes import with_pivoted_attributes
from quotelens.operators.color import with_rating_and_currency
from quotelens.operators.events import COVER, TALK
from quotelens.plans.desk import Desk
from quotelens.queries.standard import STANDARD
from quotelens.reports import estimates, market, marks
from quotelens.settings import Settings


def _color_without_outliers(desk: Desk) -> DataFrame:
    return desk.accepted(desk.eligible).filter("NOT outlier")


def mark_moves(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return one closing price per security and day, with its change from the previous close and from midday."""
    desk = Desk.open(spark, data_dir, settings)
    return desk.marks


def missing_marks(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Find missing, incomplete, duplicate or invalid closing prices by approved security and pricing day."""
    desk = Desk.open(spark, data_dir, settings)
    return marks.missing_marks(desk.tables["prices"], desk.approved)


def stale_mark_runs(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Find closing prices unchanged for at least five pricing days, with the color observed in that period."""
    desk = Desk.open(spark, data_dir, settings)
    return marks.stale_mark_runs(desk.marks, _color_without_outliers(desk))


def point_in_time_color(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Join each closing price to the latest color available as of its date."""
    desk = Desk.open(spark, data_dir, settings)
    return marks.point_in_time_color(desk.marks, _color_without_outliers(desk))


def mark_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Backtest previous closing prices against trades and auction covers, per sector."""
    desk = Desk.open(spark, data_dir, settings)
    return marks.mark_backtest(
        desk.matched(marks.TRADE_BIASES), desk.marks, desk.universe
    )


def sector_color_moves(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Compute each sector's daily price direction from securities requoted within a week."""
    desk = Desk.open(spark, data_dir, settings)
    return market.sector_color_moves(_color_without_outliers(desk), desk.universe)


def manager_rating_summary(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Summarize the priced book by collateral manager and rating, with subtotals and balance-weighted bids."""
    desk = Desk.open(spark, data_dir, settings)
    fields = desk.fields_named(market.BOOK_ATTRIBUTES)
    securities = with_pivoted_attributes(
        desk.sheet_securities, desk.tables["security_attributes"], fields
    )
    return market.manager_rating_summary(desk.snapshot(securities))


def best_bid_offer(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return each security's end-of-day best bid and offer, flagging crossed markets."""
    desk = Desk.open(spark, data_dir, settings)
    return market.best_bid_offer(desk.matched(market.DEALER_BIASES))


def spread_curve(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Compute weekly spread quartiles by original rating and average life, for pricing unquoted tranches."""
    desk = Desk.open(spark, data_dir, settings)
    picks = with_rating_and_currency(
        desk.picks("spread_bid", "wal"), desk.ratings, desk.currencies
    )
    return market.spread_curve(picks, settings.color.currency)


def auction_results(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Compare each auction's cover with the preceding price talk."""
    desk = Desk.open(spark, data_dir, settings)
    return market.auction_results(desk.matched([TALK, COVER]))


def rolling_liquidity(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Count each security's quotes, dealers, active days and trades over a trailing seven-day window."""
    desk = Desk.open(spark, data_dir, settings)
    return market.rolling_liquidity(desk.matched())


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Estimate the median and tail quantiles of quoted prices per sector and day, to validate the price band."""
    desk = Desk.open(spark, data_dir, settings)
    return estimates.price_quantiles(desk.matched(), desk.universe, settings.color.band)


def approx_dealer_breadth(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Estimate the daily and cumulative number of distinct CUSIPs quoted by each dealer."""
    desk = Desk.open(spark, data_dir, settings)
    return estimates.dealer_breadth(desk.eligible)


def approx_most_quoted(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Estimate which CUSIPs account for at least 0.5% of a day's quotes."""
    desk = Desk.open(spark, data_dir, settings)
    return estimates.most_quoted(desk.eligible)
