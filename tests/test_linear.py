"""Tests for the linear models against NumPy least squares on features computed in pandas."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from quotelens.models.features import FEATURES, INPUTS
from quotelens.queries import STANDARD, margins
from tests.tables import january_date


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def read_sheet(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/analyst_sheet.parquet")
        .set_index("sheet_row")
        .sort_index()
    )


def with_features(sheet_pdf):
    pdf = sheet_pdf.assign(
        tier=sheet_pdf.manager_tier.str.extract(r"([0-9])\Z")[0].astype(float)
    )
    pdf["filled_count"] = pdf[list(INPUTS)].isna().sum(axis=1)
    pdf = pdf.fillna({name: pdf[name].dropna().median() for name in INPUTS})
    return pdf.assign(
        mvocm=pdf.market_value_oc - pdf.market_value_oc.dropna().median(),
        mvocxfm=pdf.market_value_oc * pdf.floater_margin,
        walxfm=pdf.wal * pdf.floater_margin,
        rev=(pdf.reinv_end_year - 2024).fillna(0),
        weight=1 + pdf.bias.isin(STANDARD.models.reliable_biases),
    )


def filter_usable_rows(pdf):
    return pdf[pdf.bias.isin(STANDARD.models.training_biases)].dropna(
        subset=["new_dm", *FEATURES]
    )


def filter_training_rows(pdf):
    return filter_usable_rows(pdf[pdf.quote_date > january_date(23)])


def predict(training_pdf, features_pdf):
    weighted_pdf = training_pdf.loc[training_pdf.index.repeat(training_pdf.weight)]
    coefficients = np.linalg.lstsq(
        weighted_pdf[list(FEATURES)].assign(one=1), weighted_pdf.new_dm, rcond=1e-10
    )[0]
    return features_pdf[list(FEATURES)].assign(one=1) @ coefficients


def run_query_to_pandas(query, spark, data_dir, index_col="sheet_row"):
    return (
        query(spark, data_dir).toArrow().to_pandas().set_index(index_col).sort_index()
    )


def test_each_sector_is_fitted_independently(spark, data_dir):
    sheet_pdf = read_sheet(data_dir)
    result_pdf = run_query_to_pandas(margins.margin_linear_by_sector, spark, data_dir)
    sheet_pdf = sheet_pdf[sheet_pdf.sector.fillna("") != ""]
    assert list(result_pdf.index) == list(sheet_pdf.index)
    for _, sector_pdf in sheet_pdf.groupby("sector"):
        features_pdf = with_features(sector_pdf)
        training_pdf = filter_training_rows(features_pdf)
        assert set(result_pdf.training_rows[features_pdf.index]) == {len(training_pdf)}
        expected = (
            predict(training_pdf, features_pdf) if len(training_pdf) >= 20 else np.nan
        )
        np.testing.assert_allclose(
            result_pdf.dm_linear[features_pdf.index], expected, rtol=0, atol=1e-6
        )


def test_walk_forward_trains_each_day_on_preceding_week(spark, data_dir):
    features_pdf = with_features(read_sheet(data_dir))
    result_pdf = run_query_to_pandas(
        margins.margin_walk_forward, spark, data_dir, "market_date"
    )
    assert list(result_pdf.index) == sorted(set(features_pdf.market_date.dropna()))
    features_pdf = filter_usable_rows(features_pdf)
    for market_date, metrics in result_pdf.iterrows():
        training_pdf = features_pdf[
            (features_pdf.market_date < market_date)
            & (features_pdf.quote_date > market_date - timedelta(7))
            & (features_pdf.quote_date < market_date)
        ]
        test_pdf = features_pdf[features_pdf.market_date == market_date]
        expected_errors = [np.nan, np.nan]
        if len(training_pdf) >= 20 and len(test_pdf):
            abs_error = abs(test_pdf.new_dm - predict(training_pdf, test_pdf))
            expected_errors = [
                np.average(abs_error**2, weights=test_pdf.weight) ** 0.5,
                np.average(abs_error, weights=test_pdf.weight),
            ]
        np.testing.assert_allclose(
            metrics,
            [len(training_pdf), len(test_pdf), *expected_errors],
            rtol=0,
            atol=1e-6,
        )


def test_label_review_flags_residuals_above_three_times_training_rmse(spark, data_dir):
    features_pdf = with_features(read_sheet(data_dir))
    training_pdf = filter_training_rows(features_pdf)
    residual = features_pdf.new_dm - predict(training_pdf, features_pdf)
    z_score = (
        residual
        / np.average(residual[training_pdf.index] ** 2, weights=training_pdf.weight)
        ** 0.5
    )
    result_pdf = run_query_to_pandas(margins.margin_label_review, spark, data_dir)
    assert dict(result_pdf.z_score) == pytest.approx(dict(z_score[abs(z_score) > 3]))
