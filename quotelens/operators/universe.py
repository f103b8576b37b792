"""Filter securities to the pricing and color universes and look up their attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from quotelens.functions.text import blank_to_null
from quotelens.operators.joins import salted_join
from quotelens.settings import UniverseRules

# The field_name values of the attributes required by the Color job.
DEAL_TYPE = "DealType"
CURRENCY = "Currency"
RATING = "OriginalBestRatingScore"
TICKER = "MkTicker"

SECURITY_KEY = ["sec_id", "sec_id_type"]


def approved(securities: DataFrame, rules: UniverseRules) -> DataFrame:
    """Return the securities approved for pricing, as (sec_id, sec_id_type, sector)."""
    is_approved = (col("sec_type") == rules.sec_type) & (col("status") == rules.status)
    return securities.filter(is_approved).select(
        *SECURITY_KEY, blank_to_null(col("sector")).alias("sector")
    )


def color_universe(securities: DataFrame, rules: UniverseRules) -> DataFrame:
    """Return the approved securities eligible for color: those whose sector is set and not excluded."""
    return approved(
        securities.filter(~col("sector").isin("", *rules.excluded_sectors)), rules
    )


def attribute_text() -> Column:
    """Return the attribute value as a string if field_type is String or Integer, otherwise null."""
    field_type = col("field_type")
    integer_text = col("integer_value").cast("string")
    return when(field_type == "String", col("string_value")).when(
        field_type == "Integer", integer_text
    )


def _text_attribute_rows(attributes: DataFrame, *field_names: str) -> DataFrame:
    filtered_df = attributes.filter(col("field_name").isin(*field_names))
    return filtered_df.select(
        *SECURITY_KEY, "field_name", attribute_text().alias("field_value")
    )


def with_attributes(universe: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join securities to their descriptive attribute rows; a security with none appears once, with nulls."""
    attribute_rows = _text_attribute_rows(
        attributes, DEAL_TYPE, CURRENCY, RATING, TICKER
    )
    unmatched_df = universe.join(
        attribute_rows.select(SECURITY_KEY).distinct(), SECURITY_KEY, "left_anti"
    )
    matched_df = salted_join(
        attribute_rows, universe, SECURITY_KEY, "inner", spread_by="field_value"
    )
    return unmatched_df.unionByName(matched_df, allowMissingColumns=True)


def lookup_attribute(
    universe: DataFrame, attributes: DataFrame, field_name: str, output_col: str
) -> DataFrame:
    """Return one field's distinct string values, including null, per universe sec_id, as ``output_col``."""
    matched_df = (
        _text_attribute_rows(attributes, field_name)
        .distinct()
        .join(universe, SECURITY_KEY, "left_semi")
    )
    return matched_df.select("sec_id", col("field_value").alias(output_col)).distinct()


def join_sectors(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Inner join on sec_id, producing one row per input row and distinct sector in the universe."""
    return df.join(universe.select("sec_id", "sector").distinct(), "sec_id")
