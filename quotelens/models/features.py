"""Feature engineering for the margin models: eight features and weighted training rows from a saved pricing sheet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from quotelens.functions.text import parse_tier_number
from quotelens.operators.joins import salted_join
from quotelens.operators.ordering import exact_quantiles
from quotelens.settings import ModelRules

LABEL = "new_dm"
WEIGHT = "row_weight"

# INPUTS are read from the sheet; FEATURES adds the derived columns.
INPUTS = ("wal", "floater_margin", "market_value_oc", "tier")
FEATURES = (*INPUTS, "mvocm", "mvocxfm", "walxfm", "rev")

Medians = Mapping[str, float | Column | None]


class NoTrainingRowsError(ValueError):
    """Raised when the sheet has no rows eligible for training."""

    def __init__(self) -> None:
        super().__init__(
            "no row can train: none has recent color of a usable kind, a new_dm and all features"
        )


def with_tier(sheet: DataFrame) -> DataFrame:
    """Add the manager's tier as a number."""
    return sheet.withColumn("tier", parse_tier_number(col("manager_tier")))


def _input_medians(sheet: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    unpivoted = with_tier(sheet).unpivot(list(keys), list(INPUTS), "feature", "value")
    return exact_quantiles(
        unpivoted, [*keys, "feature"], "value", {"median_value": 0.5}
    )


def _aggregate_per_input(sheet: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row of SQL aggregates per input, even for an empty sheet. ``{}`` is the input column placeholder."""
    agg_sql = ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
    structs = [
        expr(f"struct('{name}' AS feature, {agg_sql.replace('{}', name)})")
        for name in INPUTS
    ]
    return (
        with_tier(sheet).agg(array(*structs).alias("inputs")).select(inline("inputs"))
    )


def input_profile(sheet: DataFrame) -> DataFrame:
    """Return the non-null count, null count and exact median of each input."""
    counts = _aggregate_per_input(
        sheet, value_count="count({})", missing_count="count_if({} IS NULL)"
    )
    return counts.join(_input_medians(sheet), "feature", "left")


def estimated_medians(sheet: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return each input's non-null count and one-pass approximate median (relative rank error <= 1 / ``accuracy``)."""
    return _aggregate_per_input(
        sheet,
        value_count="count({})",
        median_estimate=f"percentile_approx({{}}, 0.5, {accuracy})",
    )


def column_medians(sheet: DataFrame) -> dict[str, float | None]:
    """Return the exact median of each input over all rows, labelled or not, or None for an input with no values."""
    medians = dict(_input_medians(sheet).collect())
    return {name: medians.get(name) for name in INPUTS}


def impute(sheet: DataFrame, medians: Medians) -> DataFrame:
    """Fill missing inputs with their medians. ``filled_count`` is the number of inputs imputed in each row."""
    fill_values = {name: lit(medians[name]).cast("double") for name in INPUTS}
    filled_count = sum(
        (col(name).isNull() & value.isNotNull()).cast("int")
        for name, value in fill_values.items()
    )
    imputed_cols = {name: coalesce(name, value) for name, value in fill_values.items()}
    return with_tier(sheet).withColumns({"filled_count": filled_count, **imputed_cols})


def with_features(sheet: DataFrame, medians: Medians, year: int) -> DataFrame:
    """Impute missing inputs and add the four derived features to a batch or streaming DataFrame.

    mvocm is the collateral coverage minus its median. mvocxfm and walxfm are the coverage and the weighted average life,
    each multiplied by the floater margin. rev is the number of years from ``year`` to the end of reinvestment.
    """
    coverage = col("market_value_oc")
    margin = col("floater_margin")
    return impute(sheet, medians).withColumns(
        {
            "mvocm": coverage - lit(medians["market_value_oc"]),
            "mvocxfm": coverage * margin,
            "walxfm": col("wal") * margin,
            "rev": coalesce(col("reinv_end_year").cast("double") - year, lit(0.0)),
        }
    )


def sheet_features(sheet: DataFrame, year: int) -> DataFrame:
    """Apply ``with_features`` using medians computed over the whole sheet."""
    return with_features(sheet, column_medians(sheet), year)


def group_features(sheet: DataFrame, key: str, year: int) -> DataFrame:
    """Apply ``with_features`` using medians computed per ``key`` group."""
    median_cols = (
        F.max(when(col("feature") == name, col("median_value"))).alias(name)
        for name in INPUTS
    )
    medians = (
        _input_medians(sheet, [key])
        .groupBy(key)
        .agg(struct(*median_cols).alias("_medians"))
    )
    joined = salted_join(sheet, medians, [key], "left", spread_by="sheet_row")
    return with_features(
        joined, {name: col(f"_medians.{name}") for name in INPUTS}, year
    ).drop("_medians")


def labelled_rows(features: DataFrame, rules: ModelRules) -> DataFrame:
    """Keep rows with a label, all features and a training bias. ``row_weight`` is 2 for reliable biases, otherwise 1."""
    bias = col("bias")
    return (
        features.filter(bias.isin(*rules.training_biases))
        .dropna(subset=[LABEL, *FEATURES])
        .withColumn(WEIGHT, when(bias.isin(*rules.reliable_biases), 2).otherwise(1))
    )


def training_rows(
    features: DataFrame, pricing_date: date, rules: ModelRules
) -> DataFrame:
    """Return the ``labelled_rows`` quoted after ``pricing_date`` minus ``rules.train_days``."""
    return labelled_rows(features, rules).filter(
        col("quote_date") > pricing_date - timedelta(days=rules.train_days)
    )
