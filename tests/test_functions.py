"""Tests for ticker, tier and date column expressions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col

from quotelens.functions import dates, text
from tests.tables import at, january_date


def assert_expression_results(spark, expression, cases, data_type="string"):
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", expression).collect()) == cases


def test_split_ticker_requires_three_valid_tokens(spark):
    malformed = [
        "ABC 1",
        "A-B 1 A",
        "ABC 1 A\n",
        " ABC 1 A",
        "ABC  1 A",
        "ÄBC 1 A",
        "A 1 B C",
        None,
    ]
    cases = {"ABC 2019-1 A-R": ["ABC", "2019-1", "A-R"], "abc 1 a": ["abc", "1", "a"]}
    assert_expression_results(
        spark,
        array(*text.split_ticker(col("value"))),
        cases | dict.fromkeys(malformed, [None] * 3),
    )


def test_join_ticker_treats_null_tokens_as_empty_strings(spark):
    df = spark.createDataFrame(
        [("A", "1", "B"), ("A", None, "B"), (None, None, None)], list(text.TICKER_PARTS)
    )
    assert [row[0] for row in df.select(text.join_ticker()).collect()] == [
        "A 1 B",
        "A  B",
        "  ",
    ]


def test_normalize_identifier_only_trims_spaces_and_uppercases_ascii(spark):
    cases = {" ab1 ": "AB1", "ßé": "ßé", "\ta": "\tA", "  ": None, None: None}
    assert_expression_results(spark, text.normalize_identifier(col("value")), cases)


def test_parse_tier_number_extracts_trailing_ascii_digit(spark):
    invalid_cases = dict.fromkeys(
        ["Unranked", "Tier 1 ", "Tier 1\n", "Tier \u0663", "", None]
    )
    assert_expression_results(
        spark,
        text.parse_tier_number(col("value")),
        {"Tier 3": 3.0, "Tier 12": 2.0, "0": 0.0} | invalid_cases,
    )


def test_map_values_returns_default_for_unmapped_values(spark):
    assert_expression_results(
        spark,
        text.map_values(col("value"), {"BID": 3}, 10),
        {"BID": 3, "bid": 10, None: 10},
    )


def test_parse_date_supports_us_and_eu_styles_with_optional_padding(spark):
    invalid_cases = dict.fromkeys(
        [
            "2/30/2024",
            "1/2/24",
            "1/2/2024 ",
            "001/2/2024",
            "1/1/0000",
            "2024-01-02",
            None,
        ]
    )
    month_first = {"1/2/2024": january_date(2), "13/01/2024": None}
    day_first = {"1/2/2024": date(2024, 2, 1), "13/01/2024": january_date(13)}
    assert_expression_results(
        spark, dates.parse_date(col("value"), "US"), month_first | invalid_cases
    )
    assert_expression_results(
        spark, dates.parse_date(col("value"), "EU"), day_first | invalid_cases
    )


def test_format_date_zero_pads_day_and_month(spark):
    assert_expression_results(
        spark,
        dates.format_date(col("value"), "US"),
        {january_date(5): "01/05/2024", None: None},
        "date",
    )
    assert_expression_results(
        spark,
        dates.format_date(col("value"), "EU"),
        {january_date(5): "05/01/2024"},
        "date",
    )
    with pytest.raises(ValueError, match="US or EU"):
        dates.format_date(col("value"), "ISO")


def test_period_start_ignores_daylight_saving_gap(spark):
    cases = {
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 22, 59, 59, 999_999): datetime(1969, 12, 31, 22),
        at(30, 0): at(30, 0),
    }
    assert_expression_results(
        spark,
        dates.period_start(col("value"), timedelta(hours=1)),
        cases,
        "timestamp_ntz",
    )


def test_weeks_start_on_monday(spark):
    assert_expression_results(
        spark,
        dates.week_start(col("value")),
        {january_date(28): january_date(22), january_date(29): january_date(29)},
        "date",
    )
