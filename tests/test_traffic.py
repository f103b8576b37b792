"""Shuffle volume tests for the color steps when the alias index is too large to broadcast. All test data is synthetic."""

import pytest
from quotelens.operators import graph, history, joins
from quotelens.queries import color, market
from quotelens.session import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF, materialize
from tests.support import (
    assert_matches_sql,
    collect_shuffle_stats,
    spark_settings,
    values,
)
from tests.tables import (
    at,
    make_attribute,
    january_date,
    make_desk_price,
    create_input_df,
    make_quote,
    security,
    make_color_history_row,
    write_tables,
)

SECURITY_IDS = [f"S{i}" for i in range(40)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, data_root):
    """Write five marks and five midnight quotes per security, plus twice as many quotes that match no security."""
    matched_quotes = [
        make_quote(98.0 + i, cusip=sec_id, message_id=f"{sec_id}-{i}")
        for sec_id in SECURITY_IDS
        for i in range(5)
    ]
    unmatched_quotes = [make_quote(cusip=f"X{i}") for i in range(400)]
    tables = {
        "dealer_quotes": [
            row | {"quote_time": at(24, 0)} for row in matched_quotes + unmatched_quotes
        ],
        "securities": map(security, SECURITY_IDS),
        "security_attributes": [
            make_attribute("Currency", "USD", sec_id) for sec_id in SECURITY_IDS
        ],
        "prices": [
            make_desk_price(sec_id=sec_id, market_date=january_date(day))
            for sec_id in SECURITY_IDS
            for day in range(22, 27)
        ],
    }
    return str(write_tables(tmp_path_factory.mktemp("traffic"), data_root, **tables))


@pytest.fixture(autouse=True)
def little_broadcast(spark):
    with spark_settings(
        spark,
        {BROADCAST_BYTES_CONF: "2048", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.mark.parametrize(("room", "most"), [("0", 5000), ("64", 5000), ("65536", 1200)])
def test_bloom_prefilter_of_any_size_keeps_each_matching_row_once(spark, room, most):
    keys_df = spark.range(1000).selectExpr("int(id % 500 * 7) AS id")
    with spark_settings(spark, {BROADCAST_BYTES_CONF: room}):
        filtered_rows = values(joins.bloom_prefilter(spark.range(5000), keys_df, "id"))
    assert (
        set(values(keys_df)) <= set(filtered_rows)
        and len(set(filtered_rows)) == len(filtered_rows) <= most
    )


def test_most_unmatched_quotes_are_filtered_before_shuffle(spark, data_dir):
    runs_df = market.stale_mark_runs(spark, data_dir)
    assert (
        200 <= max(row_count for _, row_count in collect_shuffle_stats(runs_df)) < 300
    )
    assert_matches_sql(runs_df, data_dir, "stale_mark_runs")


def assert_only_picks_are_shuffled(result_df):
    assert (
        len(SECURITY_IDS)
        <= max(row_count for _, row_count in collect_shuffle_stats(result_df))
        < 3 * len(SECURITY_IDS)
    )


def test_duplicate_quotes_produce_single_pick(spark, make_desk):
    desk = make_desk(
        dealer_quotes=[make_quote(message_id="first"), make_quote(message_id="second")]
        * 2
    )
    with spark_settings(spark, {BROADCAST_BYTES_CONF: "64"}):
        assert not desk.alias_index.is_broadcast
        assert values(
            desk.detailed_picks("message_id", "wal"), "message_id", "wal"
        ) == [("first", None)]


def test_accepted_color_shuffles_details_of_few_unpicked_quotes(spark, data_dir):
    accepted_df = color.accepted_color(spark, data_dir)
    assert_only_picks_are_shuffled(accepted_df)
    assert_matches_sql(accepted_df, data_dir, "accepted_color")


def test_closing_marks_shuffle_prices_twice(spark, data_dir):
    marks_df = market.mark_moves(spark, data_dir)
    assert (
        sum("market_date" in columns for columns, _ in collect_shuffle_stats(marks_df))
        == 2
    )
    assert_matches_sql(marks_df, data_dir, "mark_moves")


def test_merge_shuffles_history_once_unless_security_exceeds_rows_per_task(spark):
    rows = [make_color_history_row(day) for day in (27, 20, 29, 22, 28, 21, 23)] + [
        make_color_history_row(29, sec_id=None)
    ]
    history_df = create_input_df(spark, "color_history", rows)
    updates_df = create_input_df(
        spark, "color_history", [make_color_history_row(30)]
    ).drop("row_no")
    with spark_settings(spark, {ROWS_PER_TASK_CONF: "4"}):
        pruned_df = history.prepare_for_merge(history_df, 3)
    merged_df = history.merge_color(
        history.prepare_for_merge(history_df, 3), updates_df, 3, 3
    )
    assert pruned_df.count() == 4 and len(collect_shuffle_stats(merged_df)) == 1
    assert values(merged_df) == values(history.merge_color(pruned_df, updates_df, 3, 3))


def test_reachable_with_small_frontier_avoids_full_shuffle_of_edges_and_visited_nodes(
    spark, monkeypatch
):
    cycle_edges = [(f"n{i}", f"n{(i + 1) % 9}") for i in range(9)]
    edges_df = spark.createDataFrame(
        cycle_edges + [(f"r{i}", None) for i in range(200)], "src string, dst string"
    )
    roots_df = edges_df.filter("src = 'n0' OR dst IS NULL").selectExpr("src AS root")
    materialized_dfs = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    with spark_settings(spark, {ROWS_PER_TASK_CONF: "50"}):
        reachable_df = graph.reachable(roots_df, edges_df)
    assert values(reachable_df.filter("root = 'n0'"), "node", "hops") == [
        (f"n{i}", i) for i in range(9)
    ]
    assert (
        reachable_df.count() == 409
        and max(
            row_count
            for df in materialized_dfs[2:]
            for _, row_count in collect_shuffle_stats(df)
        )
        < 10
    )
