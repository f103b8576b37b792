"""Queries for the Color job, its individual stages and its audit reports."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from quotelens.operators import history
from quotelens.operators.color import build_blotter, enrich_picks
from quotelens.operators.matching import IDENTIFIERS
from quotelens.operators.picking import SECURITY_DAY
from quotelens.plans.color_job import (
    rebuild_history,
    run_color,
    run_intraday,
    trim_history,
)
from quotelens.plans.desk import Desk
from quotelens.plans.history import History
from quotelens.plans.loading import ingest_quotes
from quotelens.queries.standard import STANDARD
from quotelens.reports import color
from quotelens.settings import Settings

INTRADAY_CUTOFFS = (time(10), time(14))
SWEPT_THRESHOLDS = range(6, 11)

# Backfill window for a rebuild, in days before and after the run date.
REBUILD_DAYS = (15, 1)


def color_job(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    run_id: str | None = None,
) -> DataFrame:
    """Merge each security's best quote in the lookback window into the stored history."""
    desk = Desk.open(spark, data_dir, settings)
    return run_color(desk, run_id=run_id)


def history_csv_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    path: str | None = None,
) -> DataFrame:
    """Run the Color job and export the history as editable CSV for analysts, by default to the store's folder."""
    desk = Desk.open(spark, data_dir, settings)
    run_color(desk)
    path = path or settings.history_csv or f"{desk.store.folder.path}/color_history_csv"
    records = History(desk).export(path, settings.history_date_style)
    price_cols = {
        name: records[name].cast("double")
        for name in ("level1", "bid", "ask", "level2", "px")
    }
    return records.withColumns(price_cols).withColumnsRenamed(
        {name: f"{name}_text" for name in ("quote_date", "run_date")}
    )


def color_intraday_reruns(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Run the Color job at 10:00, at 14:00 and at the close, each run building on the previous run's history."""
    desk = Desk.open(spark, data_dir, settings)
    return run_intraday(
        desk, [datetime.combine(settings.as_of, cutoff) for cutoff in INTRADAY_CUTOFFS]
    )


def color_history_rebuild(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Rebuild a lost history by backfilling business days from 15 days before the run date to one day after it."""
    desk = Desk.open(spark, data_dir, settings)
    lookback, lookahead = (timedelta(days=days) for days in REBUILD_DAYS)
    return rebuild_history(desk, settings.as_of - lookback, settings.as_of + lookahead)


def history_trim(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Re-sort a manually edited history and trim it to the retention limit."""
    desk = Desk.open(spark, data_dir, settings)
    return trim_history(desk)


def eligible_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Write eligible quotes partitioned by date with defaults filled in, and quarantine the rest."""
    desk = Desk.open(spark, data_dir, settings)
    return ingest_quotes(desk.tables["dealer_quotes"], settings.color, desk.store)


def matched_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return each eligible quote with every security it matches and the match method."""
    desk = Desk.open(spark, data_dir, settings)
    match_cols = ["quote_id", "sec_id", "copies", "matched_by"]
    source_cols = ["message_id", "contributor", "tainted", "confidence"]
    return desk.matched().select(
        *match_cols,
        *source_cols,
        "bias",
        "price",
        "price_bid",
        "price_ask",
        "quote_time",
        "quote_date",
    )


def daily_color(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the most reliable quote per security and day."""
    desk = Desk.open(spark, data_dir, settings)
    source_cols = ["message_id", "contributor", "confidence", "bias"]
    picks = desk.detailed_picks(*source_cols, "price_bid", "price_ask")
    return picks.select(
        *SECURITY_DAY,
        "quote_id",
        *source_cols,
        "price",
        "price_bid",
        "price_ask",
        "quote_time",
    )


def enriched_color(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the detailed daily picks, enriched with each security's original rating and currency."""
    desk = Desk.open(spark, data_dir, settings)
    level_cols = ["spread_bid", "spread_ask", "benchmark_index", "wal", "price_level"]
    source_cols = ["contributor", "quote_owner", "confidence"]
    id_cols = ["quote_id", "message_id", "cusip", "isin", "ticker"]
    picks = desk.detailed_picks(
        "message_id", "bias", *IDENTIFIERS, *level_cols, *source_cols
    )
    picks = enrich_picks(picks, desk.ratings, desk.currencies)
    return picks.select(
        *SECURITY_DAY,
        "orig_best_rating",
        "currency",
        *id_cols,
        "bias",
        "price",
        *level_cols,
        *source_cols,
    )


def accepted_color(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return daily picks as ranked color records, excluding other currencies and securities with no plausible price."""
    desk = Desk.open(spark, data_dir, settings)
    return desk.color_records()


def market_color(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Build the blotter: each security's best color in the lookback window, sorted from most to least reliable."""
    desk = Desk.open(spark, data_dir, settings)
    return build_blotter(desk.market_color())


def color_band_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the daily picks outside the plausible price band, flagging those that are still accepted."""
    desk = Desk.open(spark, data_dir, settings)
    return color.band_outliers(desk.picks("contributor"), desk.traits, settings.color)


def quote_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Report why each quote was or was not selected as its security's daily color."""
    desk = Desk.open(spark, data_dir, settings)
    return color.quote_outcomes(
        desk.tables["dealer_quotes"], desk.alias_index, settings.color
    )


def colorless_days(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the security-days that had quotes but no color, with the rule that filtered the quotes out."""
    desk = Desk.open(spark, data_dir, settings)
    return color.colorless_days(desk.eligible, desk.alias_index, settings.color)


def confidence_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Report how the daily picks would change under each confidence threshold from 6 to 10."""
    desk = Desk.open(spark, data_dir, settings)
    return color.threshold_sweep(
        desk.eligible, desk.alias_index, settings.color, SWEPT_THRESHOLDS
    )


def contributor_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Report how often each dealer's quotes match, get picked and agree with others, to identify unreliable dealers."""
    desk = Desk.open(spark, data_dir, settings)
    return color.contributor_scorecard(desk.eligible, desk.alias_index, settings.color)


def color_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Compute the share of the universe with usable color per sector and day."""
    desk = Desk.open(spark, data_dir, settings)
    return color.color_coverage(
        desk.eligible, desk.alias_index, desk.universe, desk.traits, settings.color
    )


def history_update_audit(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Report whether each stored row was, or would be, retained, dropped as stale or evicted by the day's Color run."""
    desk = Desk.open(spark, data_dir, settings)
    return history.merge_audit(
        History(desk).before_run(),
        desk.market_color(),
        settings.keep,
        settings.lag_days,
    )


def current_and_last_color(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return each security's stored color for the pricing date and its last color from any other run."""
    desk = Desk.open(spark, data_dir, settings)
    return history.get_current_and_last_color(History(desk).read(), settings.as_of)


def color_age(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Report the number of stored color records and the age of the latest quote for each universe security."""
    desk = Desk.open(spark, data_dir, settings)
    return color.color_age(desk.universe, History(desk).read(), settings.as_of)
