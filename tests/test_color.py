"""Tests for market color records and the color history merge, using hand-computed cases."""

from quotelens.operators import history
from tests.support import values
from tests.tables import (
    at,
    make_attribute,
    january_date,
    create_input_df,
    make_quote,
    security,
    make_color_history_row,
)


def make_desk_with_quotes(make_desk, quotes, securities):
    currency_attributes = [
        make_attribute(
            "Currency", "EUR" if row["sec_id"] == "euro" else "USD", row["sec_id"]
        )
        for row in securities
    ]
    return make_desk(
        dealer_quotes=quotes,
        securities=securities,
        security_attributes=currency_attributes,
    )


def test_outliers_are_accepted_when_security_has_a_non_outlier_day(make_desk):
    prices = {
        "bounds": [10, 105],
        "saved": [106, 100],
        "lost": [106, 9],
        "equity": [106],
        "both": [106],
        "euro": [99],
    }
    securities = [
        security(sec_id, sector="Equity" if sec_id == "equity" else "2.0_Mezz")
        for sec_id in prices
    ]
    securities.append(security("both", sec_id_type="ISIN", sector=None))
    quotes = [
        make_quote(float(price), cusip=sec_id, quote_time=at(29 + offset))
        for sec_id, daily_prices in prices.items()
        for offset, price in enumerate(daily_prices)
    ]
    desk = make_desk_with_quotes(make_desk, quotes, securities)
    assert values(desk.accepted(desk.eligible), "sec_id", "px", "outlier") == [
        ("both", 106, False),
        ("bounds", 10, False),
        ("bounds", 105, False),
        ("equity", 106, False),
        ("saved", 100, False),
        ("saved", 106, True),
    ]


def test_market_color_relabels_bids_and_prefers_ranked_bias_over_trade(make_desk):
    quotes = [
        make_quote(cusip="A", bias="BUYER", price_ask=101.0),
        make_quote(cusip="B", bias="MARKET", price_ask=0.0),
        make_quote(None, cusip="C", bias=None, price_ask=101.0),
        make_quote(cusip="D", bias="TRADE"),
        make_quote(97.0, cusip="D", bias="VALUATION", quote_time=at(28)),
        make_quote(96.0, cusip="D", bias="VALUATION", quote_time=at(27)),
        make_quote(95.0, cusip="D", bias="BWIC COVER", quote_time=at(26)),
    ]
    desk = make_desk_with_quotes(
        make_desk, quotes, [security(sec_id) for sec_id in "ABCD"]
    )
    assert values(
        desk.market_color(), "sec_id", "bias", "bias_rank", "bid", "ask", "ticker"
    ) == [
        ("A", "MARKET", 3, 100, 101, "  "),
        ("B", "BID", 3, 100, 0, "  "),
        ("C", "OFFER", 4, 0, 101, "  "),
        ("D", "VALUATION", 6, 97, 0, "  "),
    ]


# Each case holds the existing rows and the expected run days after merging a bid of 100 on January 30
# with keep=2 and lag_days=3.
MERGE_CASES = {
    "a repeat after one lookback replaces the row": (
        [make_color_history_row(27), make_color_history_row(20)],
        [30, 20],
    ),
    "so does a repeat on the same day": (
        [make_color_history_row(30), make_color_history_row(20)],
        [30, 20],
    ),
    "but not one after another gap": (
        [make_color_history_row(28), make_color_history_row(20)],
        [30, 28],
    ),
    "nor while the history is short": ([make_color_history_row(27)], [30, 27]),
    "nor at another price": (
        [make_color_history_row(27, 99.0), make_color_history_row(20)],
        [30, 27],
    ),
    "nor without a rank": (
        [make_color_history_row(27, bias_rank=None), make_color_history_row(20)],
        [30, 27],
    ),
    "only the first stored row can be stale": (
        [make_color_history_row(20), make_color_history_row(27)],
        [30, 27],
    ),
    "even if it would be trimmed anyway": (
        [make_color_history_row(run_day) for run_day in (1, 27, 20, 19, 18)],
        [30, 27],
    ),
    "later runs push the new row out": (
        [
            make_color_history_row(31),
            make_color_history_row(None),
            make_color_history_row(31),
        ],
        [31, 31],
    ),
}


def test_merge_drops_stale_row_and_retains_latest_rows(spark):
    existing_rows = [
        {**row, "sec_id": case}
        for case, (rows, _) in MERGE_CASES.items()
        for row in rows
    ]
    incoming_df = create_input_df(
        spark,
        "color_history",
        [make_color_history_row(30, sec_id=case) for case in MERGE_CASES],
    ).drop("row_no")
    merged_df = history.merge_color(
        history.select_merge_candidates(
            create_input_df(spark, "color_history", existing_rows), 2
        ),
        incoming_df,
        keep=2,
        lag_days=3,
    )
    expected = [
        (case, seq, january_date(run_day))
        for case, (_, run_days) in MERGE_CASES.items()
        for seq, run_day in enumerate(run_days, start=1)
    ]
    assert values(merged_df, "sec_id", "seq", "run_date") == sorted(expected)


def test_apply_retention_is_idempotent(spark):
    rows = [
        make_color_history_row(run_day, float(index))
        for index, run_day in enumerate([20, None, 27, 27, 30])
    ]
    retained_df = history.apply_retention(
        create_input_df(spark, "color_history", rows), 3
    )
    assert values(retained_df, "seq", "px") == [(1, 4), (2, 2), (3, 3)]
    assert values(
        history.apply_retention(history.to_input_format(retained_df), 3)
    ) == values(retained_df)


def test_backdated_sheet_includes_later_color_and_preserves_nulls(spark):
    rows = [
        make_color_history_row(30, None),
        make_color_history_row(28, 98.0, quote_date=january_date(26)),
        make_color_history_row(28),
        make_color_history_row(25),
    ]
    color_df = history.get_current_and_last_color(
        create_input_df(spark, "color_history", rows), january_date(28)
    )
    assert values(color_df, "px", "quote_date", "last_color", "last_date") == [
        (98, january_date(28), None, january_date(30))
    ]
