"""Tests for the nearest-neighbour join (against brute force) and comparable tranches (hand-computed cases)."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotelens import ModelRules
from quotelens.models.comparables import find_comparables
from quotelens.models.features import sheet_features
from quotelens.models.kd_tree import KdTree
from quotelens.models.neighbours import find_nearest_peers
from quotelens.session import ROWS_PER_TASK_CONF
from tests.support import get_physical_plan, spark_settings, values
from tests.tables import january_date, create_input_df

SCHEMA = "sheet_row bigint, sec_id string, a double, b double, c double"
AXES = "abc"
QUOTED_ROW = {
    **{
        "wal": 4.0,
        "floater_margin": 1.5,
        "market_value_oc": 110.0,
        "manager_tier": "Tier 1",
    },
    **{"new_dm": 200.0, "bias": "BID", "quote_date": january_date(30)},
}

POINT_DISTRIBUTIONS = {
    "cloud with outliers": lambda rng: [
        rng.gauss(0, 1) * rng.choice([1] * 30 + [500]) for _ in AXES
    ],
    "grid of ties": lambda rng: [float(rng.randrange(5)) for _ in AXES],
    "half at one point": lambda rng: (
        [0.5] * 3 if rng.random() < 0.5 else [rng.random() for _ in AXES]
    ),
    "closer than the rounding": lambda rng: [rng.random() * 4e-6 for _ in AXES],
}


def brute_force_nearest_neighbors(targets, peers, count):
    for sheet_row, sec_id, *point in targets:
        candidates = (
            (peer[0], math.dist(point, peer[2:])) for peer in peers if peer[1] != sec_id
        )
        nearest = sorted(
            candidates, key=lambda candidate: (round(candidate[1], 6), candidate[0])
        )[:count]
        yield from (
            (sheet_row, rank, peer_row, pytest.approx(distance))
            for rank, (peer_row, distance) in enumerate(nearest, 1)
        )


def search(spark, targets, peers, count):
    input_dfs = (spark.createDataFrame(rows, SCHEMA) for rows in (targets, peers))
    return find_nearest_peers(*input_dfs, [col(axis) for axis in AXES], count)


@pytest.mark.parametrize("layout", POINT_DISTRIBUTIONS)
def test_nearest_peers_match_brute_force(spark, layout):
    rng = random.Random(layout)
    peers = [
        (row, f"S{row}", *POINT_DISTRIBUTIONS[layout](rng))
        for row in rng.sample(range(5000), 1500)
    ]
    non_peer_targets = [
        (
            5000 + row,
            rng.choice([None, "X", peers[0][1]]),
            *POINT_DISTRIBUTIONS[layout](rng),
        )
        for row in range(300)
    ]
    targets = sorted(peers[:300] + non_peer_targets)
    with spark_settings(spark, {ROWS_PER_TASK_CONF: "128"}):
        result_df = search(spark, targets, peers, 4)
        pairs = values(
            result_df, "sheet_row", "peer_rank", "peer.sheet_row", "distance"
        )
    assert pairs == list(brute_force_nearest_neighbors(targets, peers, 4))
    assert not any(
        join_strategy in get_physical_plan(result_df)
        for join_strategy in ("Cartesian", "NestedLoop", "Broadcast")
    )


def test_kd_tree_radius_search_prunes_leaves_without_missing_points():
    points = np.random.default_rng(0).normal(size=(20_000, 3))
    tree = KdTree(points, 24, 6)
    query_points = points[:50]
    leaves = tree.leaf_of(points)
    query_leaf_pairs = set(zip(*tree.leaves_within(query_points, np.full(50, 0.1))))
    query_indices, point_indices = np.nonzero(
        np.linalg.norm(query_points[:, None] - points, axis=2) <= 0.1
    )
    assert (
        set(zip(query_indices, leaves[point_indices])) <= query_leaf_pairs
        and len(query_leaf_pairs) < 50 * 8
    )
    assert all(6 <= size <= 24 for size in np.unique_counts(leaves).counts)


def comparables(spark, *rows, **rules):
    sheet_df = create_input_df(
        spark,
        "analyst_sheet",
        [{"sheet_row": index, **QUOTED_ROW, **row} for index, row in enumerate(rows)],
    )
    comparables_df = find_comparables(
        sheet_features(sheet_df, 2024), january_date(30), ModelRules(**rules)
    )
    return values(
        comparables_df,
        "sheet_row",
        "peer_rank",
        "peer_row",
        "peer_dm",
        F.round("distance", 9),
    )


def test_comparables_use_latest_row_per_security_and_exclude_self_matches(spark):
    rows = [
        {"sec_id": "A", "wal": 2.0, "new_dm": 100.0},
        {"sec_id": "A", "wal": 6.0, "quote_date": january_date(29)},
        {"sec_id": "B", "wal": 6.0},
        {"sec_id": None, "wal": 2.0},
        {"sec_id": "C", "wal": math.inf},
    ]
    expected = [
        (0, 1, 2, 200, 2),
        (1, 1, 2, 200, 0),
        (2, 1, 0, 100, 2),
        (3, 1, 0, 100, 0),
        (3, 2, 2, 200, 2),
    ]
    assert comparables(spark, *rows) == expected


def test_distance_ties_are_broken_by_sheet_row(spark):
    actual = comparables(
        spark, *({"sec_id": sec_id} for sec_id in "ABCD"), comparables=1
    )
    assert actual == [
        (0, 1, 1, 200, 0),
        (1, 1, 0, 200, 0),
        (2, 1, 0, 200, 0),
        (3, 1, 0, 200, 0),
    ]


def test_distance_does_not_overflow_for_large_values(spark):
    actual = comparables(
        spark, {"sec_id": "A", "wal": 1e200}, {"sec_id": "B", "wal": -1e200}
    )
    assert actual == [(0, 1, 1, 200, 2), (1, 1, 0, 200, 2)]


@pytest.mark.parametrize(
    "rows", [[], [{"sec_id": "A", "bias": "OFFER"}, {"sec_id": "B", "new_dm": None}]]
)
def test_returns_no_comparables_without_quoted_rows(spark, rows):
    assert comparables(spark, *rows) == []
