"""Tests for job outputs and idempotent reruns."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from quotelens import Desk, ModelRules
from quotelens.plans.loading import ingest_quotes
from quotelens.queries import color, margins
from tests.support import values
from tests.tables import (
    NAN,
    at,
    make_attribute,
    january_date,
    make_desk_price,
    make_quote,
)


def test_ingest_quotes_is_idempotent(make_desk):
    desk = make_desk(
        dealer_quotes=[
            make_quote(),
            make_quote(quote_time=at(29)),
            make_quote(quote_owner="DEMO"),
        ]
    )
    for _ in range(2):
        ingested_df = ingest_quotes(
            desk.tables["dealer_quotes"], desk.settings.color, desk.store
        )
    assert {path.split("/")[-2] for path in ingested_df.inputFiles()} == {
        "quote_date=2024-01-29",
        "quote_date=2024-01-30",
    }
    assert ingested_df.count() == 2
    assert values(desk.store.table("rejected_quotes").read(), "reason") == [("OWNER",)]


@pytest.fixture
def small_desk(make_desk):
    def make_small_desk(analyst_margins):
        attributes = {
            "Currency": "USD",
            "FloaterMargin": 2.5,
            "MarketValueOC": 110.0,
            "CollateralManagerTier": "Tier 1",
        }
        desk = make_desk(
            dealer_quotes=[make_quote(100.0)],
            prices=[make_desk_price(98.0)] * 2,
            index_rates=[
                {
                    "index_name": "TERM3M",
                    "rate_date": january_date(29),
                    "index_rate": 5.3,
                }
            ],
            security_attributes=[
                make_attribute(name, value) for name, value in attributes.items()
            ],
            analyst_sheet=[
                {
                    "sheet_row": index,
                    "sec_id": "A",
                    "market_date": january_date(day),
                    "new_dm": margin,
                }
                for index, (day, margin) in enumerate(analyst_margins)
            ],
        )
        return Desk(
            desk.tables, replace(desk.settings, models=ModelRules(forest_trees=10))
        )

    return make_small_desk


def test_suggestions_are_priced_at_as_of_index_rate_and_exported_in_order(
    spark, make_desk, tmp_path
):
    base_row = {
        "sec_id": "A",
        "market_date": january_date(30),
        "wal": 0.5,
        "floater_margin": 2.0,
    }
    training_fields = {
        "quote_date": january_date(30),
        "bias": "BID",
        "new_dm": 300.0,
        "market_value_oc": 110.0,
        "manager_tier": "Tier 1",
    }
    row_overrides = [
        training_fields,
        {"sec_id": None, "floater_margin": 3.0},
        {"sec_id": ' "B",\n', "market_date": january_date(28)},
        *({"market_date": market_date} for market_date in (january_date(2), None)),
        *({"wal": wal} for wal in (0.0, NAN, float("inf"))),
    ]
    index_rates = [
        ("TERM1M", 30, 4.0),
        ("TERM1M", 30, 5.0),
        ("TERM1M", 31, 9.0),
        ("TERM3M", 26, -3.0),
        ("TERM3M", 30, NAN),
    ]
    desk = make_desk(
        analyst_sheet=[
            {"sheet_row": 10 * index, **base_row, **overrides}
            for index, overrides in enumerate(row_overrides)
        ][::-1],
        security_attributes=[make_attribute("FloaterIndex", "TERM1M")],
        index_rates=[
            {"index_name": name, "rate_date": january_date(day), "index_rate": rate}
            for name, day, rate in index_rates
        ],
    )
    query_args = (
        spark,
        str(tmp_path / "data"),
        replace(desk.settings, models=ModelRules(forest_trees=10)),
    )
    assert values(
        margins.suggested_prices(*query_args), "sheet_row", "index_rate", "price_forest"
    ) == [
        (0, 5, pytest.approx(1.75 / 1.02 + 101.75 / 1.02**2)),
        (10, -3, 100),
        (20, -3, 99.5),
        *((sheet_row, None, None) for sheet_row in (30, 40)),
        *((sheet_row, 5, None) for sheet_row in (50, 60, 70)),
    ]
    exported_df = margins.margin_suggestions_csv_export(
        *query_args, path=str(tmp_path / "out")
    )
    assert values(
        exported_df, "record_no", "sheet_row", "sec_id", "new_dm", "dm_tree"
    ) == [
        (
            index + 1,
            10 * index,
            overrides.get("sec_id", "A"),
            overrides.get("new_dm"),
            300,
        )
        for index, overrides in enumerate(row_overrides)
    ]
