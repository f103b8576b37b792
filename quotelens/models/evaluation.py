"""Evaluation of the margin models, and outlier detection on the analysts' labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    date_add,
    explode,
    lit,
    sqrt,
)

from quotelens.models.features import LABEL, WEIGHT
from quotelens.models.linear import fit_linear, fit_linear_by, linear_prediction
from quotelens.models.suggestions import MIN_FIT_ROWS, Regressors
from quotelens.operators.joins import salted_join
from quotelens.session import materialize
from quotelens.settings import ModelRules

_MODEL_NAMES = ("baseline", "linear", "tree", "adaboost", "forest")

# A training RMSE below this counts as a perfect fit, in which case no outliers are reported.
_PERFECT_FIT_TOLERANCE = 1e-6


def _weighted_mean(value: Column) -> Column:
    return F.sum(col(WEIGHT) * value) / F.sum(WEIGHT)


def _rmse(prediction: Column) -> Column:
    return sqrt(_weighted_mean((col(LABEL) - prediction) ** 2))


def compare_models_on_holdout(
    training: DataFrame, rules: ModelRules, holdout_tenths: int = 3
) -> DataFrame:
    """Return one row with the weighted holdout RMSE of each model and of a baseline that predicts the mean.

    The split uses a checksum of sec_id, so no security is in both sets. The RMSEs are null if either set is empty.
    """
    is_holdout = coalesce(
        crc32(col("sec_id").cast("binary")) % 10 < holdout_tenths, lit(False)
    )
    train = training.filter(~is_holdout)
    test = training.filter(is_holdout)
    train_count, mean_label = train.agg(count("*"), _weighted_mean(col(LABEL))).first()
    if train_count and not test.isEmpty():
        scored = (
            Regressors.fit(train, rules)
            .transform(test)
            .withColumn("dm_baseline", lit(mean_label))
        )
    else:
        scored = test.withColumns(
            {f"dm_{name}": lit(None).cast("double") for name in _MODEL_NAMES}
        )
    return scored.agg(
        lit(train_count).cast("long").alias("fit_rows"),
        count("*").alias("test_rows"),
        *(_rmse(col(f"dm_{name}")).alias(f"rmse_{name}") for name in _MODEL_NAMES),
    )


def evaluate_walk_forward(
    sheet: DataFrame, labelled: DataFrame, train_days: int
) -> DataFrame:
    """For each market_date in the sheet, fit a linear model on earlier data and score it on that date's labelled rows.

    Each row is exploded to the few test dates whose training window contains it, so all dates are fitted in one pass.
    """
    day_offset = explode(lit(list(range(1, train_days))).cast("array<int>"))
    training = (
        labelled.withColumn("_ahead", day_offset)
        .withColumn("test_date", date_add("quote_date", col("_ahead")))
        .filter("market_date < test_date")
    )
    models = materialize(
        fit_linear_by(training, "test_date", MIN_FIT_ROWS).withColumnRenamed(
            "test_date", "market_date"
        )
    )
    prediction = linear_prediction(col("coefficients"))
    metrics = (
        salted_join(
            labelled.dropna(subset="market_date"),
            models,
            ["market_date"],
            "left",
            spread_by="sheet_row",
        )
        .groupBy("market_date")
        .agg(
            count("*").alias("test_rows"),
            _rmse(prediction).alias("rmse"),
            _weighted_mean(F.abs(col(LABEL) - prediction)).alias("mae"),
        )
    )
    return (
        sheet.select("market_date")
        .dropna()
        .distinct()
        .join(
            models.selectExpr("market_date", "training_rows AS fit_rows"),
            "market_date",
            "left",
        )
        .join(metrics, "market_date", "left")
        .fillna(0, ["fit_rows", "test_rows"])
    )


def find_label_outliers(
    training: DataFrame, df: DataFrame, max_z_score: float = 3.0
) -> DataFrame:
    """Return the rows of ``df`` whose absolute linear model residual exceeds ``max_z_score`` times the training RMSE."""
    prediction = linear_prediction(fit_linear(training))
    training_rmse = training.agg(_rmse(prediction)).first()[0]
    residual = col(LABEL) - prediction
    z_score = residual / lit(
        training_rmse if training_rmse >= _PERFECT_FIT_TOLERANCE else None
    )
    return df.filter(F.abs(z_score) > max_z_score).select(
        "sheet_row",
        "sec_id",
        LABEL,
        residual.alias("residual"),
        z_score.alias("z_score"),
    )
