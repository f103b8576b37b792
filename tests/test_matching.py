"""Tests for alias resolution, quote validation and matching quotes to securities."""

import itertools
import random

import pytest

from quotelens import ColorRules
from quotelens.operators.matching import IDENTIFIERS, AliasIndex
from quotelens.operators.picking import daily_picks
from quotelens.operators.quotes import (
    eligible_quotes,
    filter_lookback_window,
    rejected_quotes,
)
from tests.support import LARGE_DATA_CONF, get_physical_plan, spark_settings, values
from tests.tables import (
    NAN,
    at,
    make_attribute,
    january_date,
    create_input_df,
    make_quote,
)

ALIAS_SCHEMA = ", ".join(f"{name} string" for name in ("sec_id", *IDENTIFIERS))


def test_aliases_resolve_transitively_across_id_types_and_cycles(make_desk):
    mappings = [
        ("A", "B", "ISIN"),
        ("B", "C", "OTHER"),
        ("C", "D", "CUSIP"),
        ("D", "A", "CUSIP"),
        ("Z", "A", "CUSIP"),
    ]
    desk = make_desk(
        id_mappings=[
            dict(zip(("orig_id", "alias_id", "alias_type"), mapping))
            for mapping in mappings
        ]
    )
    assert values(desk.closure, "alias_id", "hops") == [
        ("A", 4),
        ("B", 1),
        ("C", 2),
        ("D", 3),
    ]
    assert values(desk.aliases, "cusip", "isin") == [
        ("A", None),
        ("D", None),
        (None, "B"),
        (None, None),
    ]


def test_aliases_are_enriched_with_vendor_identifiers_and_ticker(make_desk):
    desk = make_desk(
        security_attributes=[make_attribute("MkTicker", "SH 1 A")],
        id_mappings=[{"orig_id": "A", "alias_id": "B", "alias_type": "ISIN"}],
        bond_info=[{"cusip": "A", "isin": "V"}] * 2,
    )
    assert values(desk.aliases) == [
        ("A", "A", "B", "SH", "1", "A"),
        ("A", "A", "V", "SH", "1", "A"),
    ]


def test_rejection_reason_is_first_failed_validation(spark):
    rows = [
        make_quote(None, quote_time=None, quote_owner="DEMO"),
        make_quote(None, quote_owner="", contributor="SPAM"),
        make_quote(None, contributor="SPAM"),
        make_quote(NAN),
        make_quote(0.0, bias=None),
        make_quote(None, price_ask=99.0, bias=""),
    ]
    quotes_df = create_input_df(spark, "dealer_quotes", rows)
    rules = ColorRules(blocked=["SPAM"])
    reasons = [
        reason
        for _, reason in values(rejected_quotes(quotes_df, rules), "quote_id", "reason")
    ]
    assert reasons == ["NO_TIME", "OWNER", "CONTRIBUTOR", "NO_PRICE"]
    assert values(eligible_quotes(quotes_df, rules), "price", "bias") == [
        (0.0, "BID"),
        (99.0, "OFFER"),
    ]


def test_lookback_window_includes_both_midnight_boundaries(spark):
    times = [at(26, 23, 59, 59), at(27, 0), at(31, 0), at(31, 0, 0, 1), None]
    quotes_df = create_input_df(
        spark, "dealer_quotes", [make_quote(quote_time=time) for time in times]
    )
    assert values(
        filter_lookback_window(quotes_df, january_date(30), 3), "quote_time"
    ) == [(at(27, 0),), (at(31, 0),)]


def reference_match_types(quote_identifiers, alias_identifiers):
    field_matches = [
        bool(quote_value) and quote_value == alias_value
        for quote_value, alias_value in zip(quote_identifiers, alias_identifiers)
    ]
    return [
        match_type
        for match_type, is_match in zip(
            ("CUSIP", "ISIN", "TICKER"), (*field_matches[:2], all(field_matches[2:]))
        )
        if is_match
    ]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_alias_index_matches_brute_force(spark, settings):
    # "xC1yI1" and "sT1" resemble composite join keys built from other identifiers, to test for key collisions.
    ids = ["x", "y", "xC1y", "xC1yI1", None, ""]
    tokens = ["s", "sT1", None]
    identifier_combinations = list(itertools.product(ids, ids, tokens, tokens, tokens))
    rng = random.Random(5)
    aliases = {
        (f"S{rng.randrange(5)}", *identifiers)
        for identifiers in rng.sample(identifier_combinations, 60)
    }
    quote_schema = ALIAS_SCHEMA.replace("sec_id string", "quote_id long")
    quotes_df = spark.createDataFrame(
        [
            (index, *identifiers)
            for index, identifiers in enumerate(identifier_combinations)
        ],
        quote_schema,
    )

    expected = []
    for (index, identifiers), sec_id in itertools.product(
        enumerate(identifier_combinations), sorted({alias[0] for alias in aliases})
    ):
        alias_matches = [
            match_types
            for alias in aliases
            if alias[0] == sec_id
            and (match_types := reference_match_types(identifiers, alias[1:]))
        ]
        if alias_matches:
            expected.append(
                (
                    index,
                    sec_id,
                    len(alias_matches),
                    min(match_types[0] for match_types in alias_matches),
                )
            )

    with spark_settings(spark, settings):
        matched_df = AliasIndex(
            spark.createDataFrame(list(aliases), ALIAS_SCHEMA)
        ).match(quotes_df)
        plan = get_physical_plan(matched_df)
        assert (
            values(matched_df, "quote_id", "sec_id", "copies", "matched_by") == expected
        )
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert ("BroadcastHashJoin" in plan) == (not settings)


def test_shuffle_join_scans_quotes_twice_without_exploding_them(
    spark, make_desk, as_if_large
):
    desk = make_desk(
        dealer_quotes=[
            make_quote(isin="I", shelf="S", series="1", tranche_class="A")
            for _ in range(9)
        ]
    )
    quotes_df = desk.tables["dealer_quotes"]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    eligible_df = eligible_quotes(
        quotes_df.mapInArrow(count_rows, quotes_df.schema), desk.settings.color
    )
    assert values(
        daily_picks(eligible_df, desk.alias_index, desk.settings.color), "price"
    ) == [(100,)]
    assert rows_read.value == 2 * 9
    generator_nodes = [
        node
        for node in get_physical_plan(desk.alias_index.hits(desk.eligible)).split(
            "\n\n"
        )
        if "inline(" in node
    ]
    assert generator_nodes and not any(
        "price" in node or "quote_id" in node for node in generator_nodes
    )
