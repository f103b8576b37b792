"""Queries for the security universe, its identifiers and identifier data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelens.operators import aliases
from quotelens.operators.universe import with_attributes
from quotelens.plans.desk import Desk
from quotelens.plans.loading import store_aliases
from quotelens.queries.standard import STANDARD
from quotelens.reports import identifiers
from quotelens.settings import Settings


def security_universe(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the securities eligible for color, with deal type, currency, rating and ticker as string attribute rows."""
    desk = Desk.open(spark, data_dir, settings)
    return with_attributes(desk.universe, desk.tables["security_attributes"])


def identifier_closure(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the transitive closure of the identifier mappings for each universe security, with hop counts."""
    desk = Desk.open(spark, data_dir, settings)
    return desk.closure


def security_aliases(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Store the CUSIPs, ISINs and ticker tokens used to match quotes to securities."""
    desk = Desk.open(spark, data_dir, settings)
    return store_aliases(desk)


def validated_tickers(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the validated tickers for each validated CUSIP and ISIN."""
    desk = Desk.open(spark, data_dir, settings)
    return aliases.validated_tickers(desk.tables["instrument_ids"])


def ticker_audit(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Check whether each security's master ticker is usable for matching and agrees with a validated ticker."""
    desk = Desk.open(spark, data_dir, settings)
    return identifiers.ticker_audit(
        desk.universe, desk.master_tickers, desk.tables["instrument_ids"]
    )


def ambiguous_identifiers(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Find identifiers that would match a single quote to multiple securities."""
    desk = Desk.open(spark, data_dir, settings)
    return identifiers.ambiguous_identifiers(desk.aliases)


def mapping_cycles(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Find identifiers whose mappings form a cycle, labeled by cycle."""
    desk = Desk.open(spark, data_dir, settings)
    return identifiers.mapping_cycles(desk.tables["id_mappings"])


def identifier_families(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Group all identifiers into connected components to reveal duplicate instruments in the security master."""
    desk = Desk.open(spark, data_dir, settings)
    tables = desk.tables
    return identifiers.identifier_families(
        tables["securities"], tables["id_mappings"], tables["bond_info"]
    )


def unmatched_identifiers(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Find quoted identifiers that match no security, flagging mismatches caused only by case or padding."""
    desk = Desk.open(spark, data_dir, settings)
    return identifiers.unmatched_identifiers(desk.eligible, desk.aliases)
