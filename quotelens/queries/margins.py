"""Queries that run the Suggest job, its individual models and model evaluation on the saved analyst sheet."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from quotelens.models import evaluation, features
from quotelens.models.boosting import AdaBoostRegressor
from quotelens.models.comparables import find_comparables
from quotelens.models.features import FEATURES, LABEL, WEIGHT
from quotelens.models.linear import fit_linear, linear_prediction
from quotelens.models.suggestions import PREDICTIONS, suggest_by_sector
from quotelens.models.trees import fit_forest, fit_tree
from quotelens.plans.desk import Desk
from quotelens.plans.suggest_job import (
    export_suggestions,
    price_suggestions,
    run_fit,
    run_score,
    run_suggest,
)
from quotelens.queries.standard import STANDARD
from quotelens.session import repartition_evenly
from quotelens.settings import Settings

_ROW_KEY = ("sheet_row", "sec_id")


def _build_features(desk: Desk) -> DataFrame:
    return features.sheet_features(
        desk.tables["analyst_sheet"], desk.settings.as_of.year
    )


def _build_training_set(desk: Desk, features_df: DataFrame) -> DataFrame:
    return features.training_rows(
        features_df, desk.settings.as_of, desk.settings.models
    )


def margin_suggestion_job(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Fit four models on recently quoted rows and store each model's predicted margin for every row."""
    desk = Desk.open(spark, data_dir, settings)
    return run_suggest(desk.tables["analyst_sheet"], settings, desk.store).select(
        *_ROW_KEY, LABEL, *FEATURES, *PREDICTIONS
    )


def margin_model_reuse(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Fit and save the four models as of the previous day, then score all rows with the saved models."""
    desk = Desk.open(spark, data_dir, settings)
    sheet = desk.tables["analyst_sheet"]
    is_historical = coalesce(col("market_date") < settings.as_of, lit(False))
    run_fit(
        sheet.filter(is_historical),
        settings.as_of - timedelta(days=1),
        settings.models,
        desk.store,
    )
    return run_score(sheet, desk.store).select(
        *_ROW_KEY, is_historical.alias("seen"), *FEATURES, *PREDICTIONS
    )


def margin_suggestions_csv_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD,
    path: str | None = None,
) -> DataFrame:
    """Run the Suggest job and export its margins to CSV in sheet order, by default under the store's folder."""
    desk = Desk.open(spark, data_dir, settings)
    run_suggest(desk.tables["analyst_sheet"], settings, desk.store)
    return export_suggestions(
        desk.store, path or f"{desk.store.folder.path}/margin_suggestions_csv"
    )


def suggested_prices(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Run the Suggest job and convert each model's margin to a bid price using the index rate for the row's date."""
    desk = Desk.open(spark, data_dir, settings)
    run_suggest(desk.tables["analyst_sheet"], settings, desk.store)
    return price_suggestions(desk, desk.tables["analyst_sheet"])


def comparable_tranches(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Find the most similar recently quoted securities for each sheet row, with their margins for comparison."""
    desk = Desk.open(spark, data_dir, settings)
    return find_comparables(_build_features(desk), settings.as_of, settings.models)


def feature_medians(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return each model input's missing value count and the exact median used for imputation."""
    desk = Desk.open(spark, data_dir, settings)
    return features.input_profile(desk.tables["analyst_sheet"])


def approx_feature_medians(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Estimate the imputation median of each model input in a single pass."""
    desk = Desk.open(spark, data_dir, settings)
    return features.estimated_medians(desk.tables["analyst_sheet"])


def margin_features(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the label and eight features for each sheet row, with missing feature values imputed."""
    desk = Desk.open(spark, data_dir, settings)
    return _build_features(desk).select(*_ROW_KEY, LABEL, *FEATURES)


def margin_training_set(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the weighted training set for the margin models."""
    desk = Desk.open(spark, data_dir, settings)
    return _build_training_set(desk, _build_features(desk)).select(
        *_ROW_KEY, WEIGHT, LABEL, *FEATURES
    )


def margin_linear(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Predict a margin for each sheet row using weighted least squares."""
    desk = Desk.open(spark, data_dir, settings)
    features_df = _build_features(desk)
    return features_df.select(
        *_ROW_KEY,
        linear_prediction(fit_linear(_build_training_set(desk, features_df))).alias(
            "dm_linear"
        ),
    )


def margin_tree(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Predict a margin for each sheet row using a single unpruned regression tree."""
    desk = Desk.open(spark, data_dir, settings)
    features_df = _build_features(desk)
    model = fit_tree(_build_training_set(desk, features_df), settings.models.seed)
    return model.transform(
        repartition_evenly(features_df, "sheet_row"), "dm_tree"
    ).select(*_ROW_KEY, "dm_tree")


def margin_forest(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Predict a margin for each sheet row using a random forest."""
    desk = Desk.open(spark, data_dir, settings)
    features_df = _build_features(desk)
    rules = settings.models
    model = fit_forest(
        _build_training_set(desk, features_df), rules.forest_trees, rules.seed
    )
    return model.transform(
        repartition_evenly(features_df, "sheet_row"), "dm_forest"
    ).select(*_ROW_KEY, "dm_forest")


def margin_adaboost(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Predict a margin for each sheet row using AdaBoost with shallow trees, and report the ensemble size."""
    desk = Desk.open(spark, data_dir, settings)
    features_df = _build_features(desk)
    rules = settings.models
    model = AdaBoostRegressor(rules.boosted_trees, bins=rules.boosting_bins).fit(
        _build_training_set(desk, features_df)
    )
    scored = model.transform(repartition_evenly(features_df, "sheet_row")).selectExpr(
        *_ROW_KEY, "prediction AS dm_adaboost"
    )
    return scored.withColumn("tree_count", lit(len(model.trees)))


def margin_linear_by_sector(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Predict margins using one linear model per sector, imputing missing values with sector medians."""
    desk = Desk.open(spark, data_dir, settings)
    sheet = desk.tables["analyst_sheet"].dropna(subset="sector")
    features_df = features.group_features(sheet, "sector", settings.as_of.year)
    return suggest_by_sector(
        _build_training_set(desk, features_df), features_df
    ).select("sheet_row", "sector", "training_rows", "dm_linear")


def margin_holdout_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Compare the four models' errors on a holdout set of securities."""
    desk = Desk.open(spark, data_dir, settings)
    return evaluation.compare_models_on_holdout(
        _build_training_set(desk, _build_features(desk)), settings.models
    )


def margin_walk_forward(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the linear model's daily walk-forward error, training on the preceding week for each day."""
    desk = Desk.open(spark, data_dir, settings)
    rules = settings.models
    labelled = features.labelled_rows(_build_features(desk), rules)
    return evaluation.evaluate_walk_forward(
        desk.tables["analyst_sheet"], labelled, rules.train_days
    )


def margin_label_review(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD
) -> DataFrame:
    """Find analyst margins with large linear model residuals, which may indicate typos or mispricing."""
    desk = Desk.open(spark, data_dir, settings)
    features_df = _build_features(desk)
    return evaluation.find_label_outliers(
        _build_training_set(desk, features_df), features_df
    )
