"""Queries for the Data job, its price and attribute inputs, and the end-to-end daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelens.models.suggestions import PREDICTIONS
from quotelens.operators.attributes import pivot_attributes
from quotelens.operators.history import recency_order, with_first_row_per_run
from quotelens.operators.pricing import build_sheet_archive
from quotelens.plans.daily_run import run_actions
from quotelens.plans.desk import Desk
from quotelens.plans.history import History
from quotelens.plans.loading import load_history
from quotelens.plans.sheet_job import (
    backfill_archive,
    build_sheet,
    export_sheet,
    run_sheet,
)
from quotelens.queries.standard import STANDARD
from quotelens.reports import attributes, marks
from quotelens.settings import Settings


def desk_daily_run(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Run the Color, Data and Suggest jobs in order, and return each sheet row's color and suggested margins."""
    desk = Desk.open(spark, data_dir, settings)
    color_columns = [
        "bias",
        "message_id",
        "new_bid_price",
        "diff",
        "last_color",
        "last_date",
    ]
    return run_actions(desk).select(
        "sec_id", "ticker", "price_bid", *color_columns, "new_dm", *PREDICTIONS
    )


def pricing_sheet_job(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Build and store the pricing sheet with the fields configured in the field dictionary."""
    desk = Desk.open(spark, data_dir, settings)
    return run_sheet(desk)


def pricing_sheet_from_csv(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Build the pricing sheet with color from the CSV history files, latest run first, quarantining invalid lines."""
    desk = Desk.open(spark, data_dir, settings)
    # The files cover overlapping periods, so file and line order are only tiebreakers.
    sort_order = [*recency_order(), "file_name", "line_no", "line_id"]
    return build_sheet(
        desk, load_history(desk.tables["history_lines"], desk.store, sort_order)
    )


def pricing_sheet_csv_export(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Export the pricing sheet to CSV and return the dates, IDs, comments and prices as written."""
    desk = Desk.open(spark, data_dir, settings)
    exported = export_sheet(desk, f"{desk.store.folder.path}/pricing_sheet_csv")
    date_exprs = [
        f"{name} AS {name}_text" for name in ("market_date", "quote_date", "last_date")
    ]
    price_columns = ["price_bid", "new_bid_price", "diff"]
    return exported.selectExpr(
        "sec_id", "ticker", *date_exprs, "message_id", "comment_text", *price_columns
    )


def pricing_sheet_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Backfill the archive of sheet prices and color for every date, batch and sector, partitioned by date."""
    desk = Desk.open(spark, data_dir, settings)
    return backfill_archive(desk)


def discount_margin_solve(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Build the pricing sheet and convert each row's new bid price to a discount margin in basis points."""
    desk = Desk.open(spark, data_dir, settings)
    input_columns = [
        "new_bid_price",
        "wal",
        "floater_margin",
        "index_name",
        "index_rate",
    ]
    sheet = run_actions(desk, ["Data", "DM"])
    return sheet.select(
        "sec_id",
        "market_date",
        "ticker",
        "bias",
        "quote_date",
        *input_columns,
        "new_dm",
    )


def price_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return desk prices of approved securities for the run's date, batch and sectors."""
    desk = Desk.open(spark, data_dir, settings)
    return desk.snapshot(desk.sheet_securities)


def price_challenges(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the 25 securities per sector whose desk price deviates most from the day's color."""
    desk = Desk.open(spark, data_dir, settings)
    securities = with_first_row_per_run(desk.approved, History(desk).read())
    return marks.price_challenges(build_sheet_archive(desk.snapshot(securities)))


def attribute_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Pivot attributes to one row per sec_id, taking the maximum value of each configured field."""
    desk = Desk.open(spark, data_dir, settings)
    return pivot_attributes(desk.tables["security_attributes"], desk.fields)


def attribute_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """For each attribute field, count the securities that have it and the rows that the pivot cannot use."""
    desk = Desk.open(spark, data_dir, settings)
    return attributes.attribute_coverage(
        desk.tables["security_attributes"], desk.fields
    )


def attribute_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Find fields with conflicting values for a security, where the pivot keeps only the maximum."""
    desk = Desk.open(spark, data_dir, settings)
    return attributes.attribute_conflicts(
        desk.tables["security_attributes"], desk.fields
    )
