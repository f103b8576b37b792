"""Tests that sketch-based estimates stay within their documented error bounds."""

import numpy as np
import pytest

from quotelens.models.features import estimated_medians
from quotelens.queries import margins, market
from quotelens.queries.equivalents import equivalent_sql
from quotelens.reports import estimates
from tests.support import run_sql, values
from tests.tables import create_input_df


@pytest.fixture(scope="module")
def quotes(spark):
    """Return quotes whose CUSIP and price cardinality far exceeds the capacity of any sketch.

    A few CUSIPs occur with known frequencies.
    """
    cusip_upper_bounds = {"a third": 333, "just enough": 338, "too few": 341}
    when_clauses = " ".join(
        f"WHEN id DIV 2 % 1000 < {bound} THEN '{cusip}'"
        for cusip, bound in cusip_upper_bounds.items()
    )
    return spark.range(0, 400_000, numPartitions=8).selectExpr(
        "'A' AS sec_id",
        "'DLR5' AS contributor",
        "date_add(DATE '2024-01-29', int(id % 2)) AS quote_date",
        f"CASE {when_clauses} ELSE string(id DIV 3) END AS cusip",
        "pmod(xxhash64(id), 1200000) / 10000D AS price",
    )


def test_price_quantiles_are_within_rank_error_bound(spark, quotes):
    universe_df = spark.createDataFrame(
        [("A", "Equity"), ("A", "Equity")], ["sec_id", "sector"]
    )
    prices_by_date = quotes.toArrow().to_pandas().groupby("quote_date").price
    for row in estimates.price_quantiles(quotes, universe_df, (10, 105)).collect():
        prices = prices_by_date.get_group(row.quote_date)
        assert (row.quote_count, row.outside_count) == (
            len(prices),
            (~prices.between(10, 105)).sum(),
        )
        ranks = [
            (prices < estimate).mean()
            for estimate in (row.price_p01, row.price_p50, row.price_p99)
        ]
        assert ranks == pytest.approx([0.01, 0.5, 0.99], abs=0.002)


def test_dealer_breadth_is_within_five_percent(quotes):
    for row in estimates.dealer_breadth(quotes).collect():
        for estimate, comparison in ((row.day_cusips, "="), (row.cusips_to_date, "<=")):
            exact_count = (
                quotes.where(f"quote_date {comparison} '{row.quote_date}'")
                .select("cusip")
                .distinct()
                .count()
            )
            assert estimate == pytest.approx(exact_count, rel=0.05)


def test_most_quoted_finds_frequent_cusips_in_high_cardinality_input(quotes):
    actual = values(
        estimates.most_quoted(quotes), "cusip", "day_quotes", "estimated_quotes"
    )
    assert [row[:2] for row in actual] == [("a third", 200_000)] * 2 + [
        ("just enough", 200_000)
    ] * 2
    assert [row[2] for row in actual] == pytest.approx(
        [66_600, 66_600, 1000, 1000], abs=200
    )


def test_counting_sketches_are_exact_on_small_edge_case_dataset(spark, odd_dir):
    quotes_pdf = (
        run_sql(odd_dir, equivalent_sql("eligible_quotes"))
        .to_pandas()
        .dropna(subset="cusip")
    )
    breadth = values(
        market.approx_dealer_breadth(spark, odd_dir),
        "contributor",
        "quote_date",
        "day_cusips",
    )
    assert {row[:2]: row[2] for row in breadth} == dict(
        quotes_pdf.groupby(["contributor", "quote_date"]).cusip.nunique()
    )
    most_quoted = values(
        market.approx_most_quoted(spark, odd_dir),
        "quote_date",
        "cusip",
        "estimated_quotes",
    )
    assert {row[:2]: row[2] for row in most_quoted} == dict(
        quotes_pdf.groupby(["quote_date", "cusip"]).size()
    )


def test_quantiles_count_each_quote_once_per_security_sector(spark, odd_dir):
    matched_quotes, sectors = (
        run_sql(odd_dir, equivalent_sql(name))
        for name in ("matched_quotes", "security_sectors")
    )
    price_groups = (
        matched_quotes.to_pandas()
        .merge(sectors.to_pandas())
        .groupby(["sector", "quote_date"])
        .price
    )
    expected = [
        (*key, len(prices), np.quantile(prices, 0.5, method="inverted_cdf"))
        for key, prices in price_groups
    ]
    quantiles_df = market.approx_price_quantiles(spark, odd_dir)
    assert (
        values(quantiles_df, "sector", "quote_date", "quote_count", "price_p50")
        == expected
    )


def test_estimated_medians_have_median_rank_and_handle_empty_input(spark, odd_dir):
    inputs_pdf = run_sql(odd_dir, equivalent_sql("sheet_inputs")).to_pandas()
    for feature, count, estimate in margins.approx_feature_medians(
        spark, odd_dir
    ).collect():
        non_null_values = inputs_pdf[feature].dropna()
        assert (
            count
            == len(non_null_values)
            >= 2
            * max(
                (non_null_values < estimate).sum(), (non_null_values > estimate).sum()
            )
        )
    empty_input_medians_df = estimated_medians(
        create_input_df(spark, "analyst_sheet", [])
    )
    assert (
        values(empty_input_medians_df, "value_count", "median_estimate")
        == [(0, None)] * 4
    )
