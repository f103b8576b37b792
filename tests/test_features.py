"""Tests for feature engineering and training row selection, using hand-computed cases."""

import pytest

from quotelens import ModelRules
from quotelens.models import features
from tests.support import values
from tests.tables import NAN, january_date, create_input_df

COMPLETE_ROW = {
    "wal": 4.0,
    "floater_margin": 1.5,
    "market_value_oc": 110.0,
    "manager_tier": "Tier 1",
    "new_dm": 200.0,
}


def create_sheet_df(spark, *rows):
    return create_input_df(
        spark,
        "analyst_sheet",
        [{"sheet_row": index, **row} for index, row in enumerate(rows)],
    )


def test_imputes_interpolated_median_and_leaves_all_null_columns_null(spark):
    imputed_df = features.sheet_features(
        create_sheet_df(spark, *({"wal": wal} for wal in (1.0, 2.0, 3.0, 4.0, NAN))),
        2024,
    )
    assert values(
        imputed_df.filter("sheet_row = 4"), "wal", "tier", "filled_count", "rev"
    ) == [(2.5, None, 1, 0)]


def test_derived_features(spark):
    sheet_df = create_sheet_df(
        spark,
        {**COMPLETE_ROW, "reinv_end_year": 2026},
        {"market_value_oc": 106.0, "reinv_end_year": 2020},
    )
    derived = values(
        features.sheet_features(sheet_df, 2024),
        "sheet_row",
        "mvocm",
        "mvocxfm",
        "walxfm",
        "rev",
    )
    assert derived == [(0, 2, 165, 6, 2), (1, -2, 159, 6, -4)]


def test_training_uses_recent_labelled_bids_and_trades_and_double_weights_reliable_rows(
    spark,
):
    bias_day_pairs = [
        ("BID", 23),
        ("BID", 24),
        ("TRADE CONFIRM", 24),
        ("OFFER", 30),
        ("BWIC COVER", 31),
        (None, 30),
    ]
    rows = [
        {**COMPLETE_ROW, "bias": bias, "quote_date": january_date(day)}
        for bias, day in bias_day_pairs
    ]
    rows += [
        {**COMPLETE_ROW, "bias": "BID"},
        {**COMPLETE_ROW, "bias": "BID", "quote_date": january_date(30), "new_dm": NAN},
    ]
    training_df = features.training_rows(
        features.sheet_features(create_sheet_df(spark, *rows), 2024),
        january_date(30),
        ModelRules(),
    )
    assert values(training_df, "sheet_row", "row_weight") == [(1, 1), (2, 2), (4, 2)]
