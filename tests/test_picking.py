"""Tests for daily quote selection. Each hand-computed case is one security-day; ``EXPECTED_WINNER`` marks the pick."""

import pytest
from pyspark.sql.functions import col, lit, nvl2

from quotelens.operators import picking
from quotelens.operators.quotes import eligible_quotes
from quotelens.queries import STANDARD
from quotelens.session import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF
from tests.support import get_physical_plan, spark_settings, values
from tests.tables import at, create_input_df, make_quote

EXPECTED_WINNER = {"message_id": "wins"}
DISTRUSTED_DEALER = {"contributor": "DLR1"}
MATCHES_TWO_ALIASES = {"shelf": "matches two aliases"}

CASES = {
    "a confident distrusted dealer counts": [
        make_quote(99.0, **DISTRUSTED_DEALER, **EXPECTED_WINNER),
        make_quote(98.0, confidence=7),
    ],
    "all quotes from the threshold up count": [
        make_quote(99.0),
        make_quote(100.0, confidence=8, **EXPECTED_WINNER),
        make_quote(101.0),
    ],
    "below the threshold only the top counts": [
        make_quote(99.0, confidence=7, **EXPECTED_WINNER),
        make_quote(confidence=6, bias="TRADE"),
    ],
    "an unknown confidence is the top": [
        make_quote(99.0, confidence=None, **EXPECTED_WINNER),
        make_quote(confidence=7),
    ],
    "but it leaves confident quotes in": [
        make_quote(99.0, confidence=None),
        make_quote(bias="TRADE", **EXPECTED_WINNER),
    ],
    "a weak distrusted leader empties the day": [
        make_quote(confidence=7, **DISTRUSTED_DEALER),
        make_quote(confidence=6),
    ],
    "so does one of unknown confidence": [
        make_quote(confidence=None, **DISTRUSTED_DEALER),
        make_quote(confidence=7),
    ],
    "unless a trusted dealer ties with it": [
        make_quote(99.0, confidence=7, **DISTRUSTED_DEALER),
        make_quote(confidence=7, **EXPECTED_WINNER),
    ],
    "the better kind wins": [
        make_quote(bias="OFFER"),
        make_quote(90.0, bias="BWIC COVER", **EXPECTED_WINNER),
        make_quote(),
    ],
    "an unlisted kind comes last": [
        make_quote(bias="bid"),
        make_quote(90.0, bias="VALUATION", **EXPECTED_WINNER),
    ],
    "two different middle prices empty the day": [make_quote(99.0), make_quote(101.0)],
    "two equal ones do not": [
        make_quote(99.0),
        make_quote(),
        make_quote(quote_time=at(30, 9), **EXPECTED_WINNER),
        make_quote(101.0),
    ],
    "a quote weighs as many aliases as it matches": [
        make_quote(101.0),
        make_quote(99.0, **MATCHES_TWO_ALIASES, **EXPECTED_WINNER),
    ],
    "the lower id breaks a tie in time": [make_quote(**EXPECTED_WINNER), make_quote()],
}


def pick_quotes(spark, rows):
    matched_df = eligible_quotes(
        create_input_df(spark, "dealer_quotes", rows), STANDARD.color
    ).withColumns({"sec_id": col("cusip"), "copies": nvl2("shelf", lit(2), lit(1))})
    levels_df = picking.aggregate_price_levels(
        picking.with_ranking_columns(matched_df, STANDARD.color), ["message_id"]
    )
    return picking.select_earliest_quote(
        picking.apply_level_filters(levels_df, matched_df)
    )


@pytest.fixture(
    scope="module", params=["1000", "1"], ids=["in one window", "split as crowded"]
)
def picks(spark, request):
    rows = [{**row, "cusip": case} for case, quotes in CASES.items() for row in quotes]
    with spark_settings(spark, {ROWS_PER_TASK_CONF: request.param}):
        return values(pick_quotes(spark, rows), "sec_id", "quote_id")


@pytest.mark.parametrize("case", CASES)
def test_selects_expected_quote(picks, case):
    expected = [row["quote_id"] for row in CASES[case] if "message_id" in row]
    assert [quote_id for sec_id, quote_id in picks if sec_id == case] == expected


def test_steps_after_price_level_aggregation_share_one_shuffle(spark):
    plan = get_physical_plan(pick_quotes(spark, [make_quote(), make_quote()]))
    assert plan.count(") Exchange") == 2


@pytest.mark.parametrize(
    ("spellings", "shuffles"), [(2, 2), (1, 3)], ids=["few spellings", "many spellings"]
)
def test_large_alias_index_prunes_unused_columns_before_shuffle(
    spark, make_desk, monkeypatch, spellings, shuffles
):
    desk = make_desk(
        dealer_quotes=[
            make_quote(99.0),
            make_quote(99.0, isin="other"),
            make_quote(99.0),
            make_quote(101.0),
            make_quote(102.0),
        ]
    )
    monkeypatch.setattr(picking, "_MAX_SPELLINGS", spellings)
    with spark_settings(spark, {BROADCAST_BYTES_CONF: "0"}):
        prices_df = desk.picks("message_id").select("price")
        plan = get_physical_plan(prices_df)
        assert values(prices_df) == [(99,)]
    assert (
        "dealer_quotes" in plan
        and "message_id" not in plan
        and plan.count(") Exchange") == shuffles
    )
