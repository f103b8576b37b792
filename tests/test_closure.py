"""Test the stored identifier transitive closure against breadth-first search as mappings and securities change."""

import random

import pytest

from quotelens import Desk
from quotelens.operators import aliases
from quotelens.plans.closure import CLOSURE, StoredClosure
from quotelens.reports.identifiers import closure_changes
from tests.support import stopped_before_publishing, values


def reference_closure(roots, edges):
    min_hops = {}
    for root in roots:
        depths, frontier = {root: 0}, [root]
        for node in frontier:
            for _, alias, alias_type in (edge for edge in edges if edge[0] == node):
                min_hops.setdefault((root, alias, alias_type), depths[node] + 1)
                if alias is not None and alias not in depths:
                    depths[alias] = depths[node] + 1
                    frontier.append(alias)
    return min_hops


def collect_closure(closure_df):
    rows = values(closure_df, "sec_id", "alias_id", "alias_type", "hops")
    assert len(rows) == len({row[:3] for row in rows})
    return {row[:3]: row[3] for row in rows}


def create_mappings_df(spark, edges):
    rows = [(*edge, "OTHER")[:3] for edge in edges]
    return spark.createDataFrame(
        rows, "orig_id string, alias_id string, alias_type string"
    ).coalesce(1)


def universe(spark, roots):
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode(split('{' '.join(roots)}', ' ')) AS sec_id"
    )


@pytest.fixture
def searches(monkeypatch):
    """Record the start nodes of each call to ``aliases.reachable``."""
    start_nodes = []
    original_reachable = aliases.reachable
    monkeypatch.setattr(
        aliases,
        "reachable",
        lambda *args: start_nodes.append(values(args[0])) or original_reachable(*args),
    )
    return start_nodes


def test_random_incremental_updates_match_full_recompute(spark, store):
    rng = random.Random(5)
    ids = [f"n{i}" for i in range(30)]
    stored_closure = StoredClosure(store)

    def generate_edges(count):
        return [
            (*rng.choices([*ids, None], k=2), rng.choice(["CUSIP", "ISIN", None]))
            for _ in range(count)
        ]

    roots, edges = ids[:12], generate_edges(45)
    assert collect_closure(
        stored_closure.refresh(
            universe(spark, roots), create_mappings_df(spark, edges * 2)
        )
    ) == reference_closure(roots, edges)
    for _ in range(2):
        added, removed = generate_edges(5), rng.sample(edges, 5) + generate_edges(1)
        edges = [edge for edge in edges if edge not in removed] + added
        assert collect_closure(
            stored_closure.apply(
                create_mappings_df(spark, added), create_mappings_df(spark, removed)
            )
        ) == reference_closure(roots, edges)
    roots, edges = ids[4:18], edges[3:]
    assert collect_closure(
        stored_closure.refresh(universe(spark, roots), create_mappings_df(spark, edges))
    ) == reference_closure(roots, edges)


def test_incremental_update_traverses_only_from_affected_nodes(
    spark, store, searches, as_if_large
):
    stored_closure = StoredClosure(store)
    table = store.table(CLOSURE, bucket_key="sec_id")
    before_df = stored_closure.refresh(
        universe(spark, "AZ"),
        create_mappings_df(spark, ["AB", "BC", "CD", "DC", "BE", "EF", "ZY"]),
    )
    delta = create_mappings_df(spark, ["BF", "FG"]), create_mappings_df(spark, ["BC"])
    with stopped_before_publishing(CLOSURE, version=2):
        stored_closure.apply(*delta)
    assert values(stored_closure.read()) == values(before_df)

    changes_df = closure_changes(before_df, stored_closure.apply(*delta))
    assert values(
        changes_df, "alias_id", "hops_before", "hops_after", "change_kind"
    ) == [
        ("B", 1, 1, "SAME"),
        ("C", 2, None, "LOST"),
        ("D", 3, None, "LOST"),
        ("E", 2, 2, "SAME"),
        ("F", 3, 2, "REROUTED"),
        ("G", None, 3, "GAINED"),
        ("Y", 1, 1, "SAME"),
    ]
    assert searches[1:] == [[("A", "B")]] * 2
    assert table.last_write()[1] == table.buckets_of(universe(spark, "ABF"))
    assert len(table.version().added) < len(table.version().parts)
    stored_closure.apply(*delta)
    assert table.version().number == 2 and len(searches) == 3


def test_closure_is_reused_across_jobs_until_mappings_change(make_desk, searches):
    edges = [
        {"orig_id": "A", "alias_id": "B", "alias_type": "ISIN"},
        {"orig_id": "B", "alias_id": "C"},
    ]
    desk = make_desk(id_mappings=edges)
    assert values(desk.aliases) == values(Desk(desk.tables, desk.settings).aliases)
    assert values(make_desk(id_mappings=edges[::-1] * 2).closure, "alias_id") == [
        ("B",),
        ("C",),
    ]
    assert len(searches) == 1
    assert values(make_desk(id_mappings=edges[:1]).closure, "alias_id") == [("B",)]


def test_apply_raises_without_stored_closure(spark, store):
    with pytest.raises(FileNotFoundError):
        StoredClosure(store).apply(
            create_mappings_df(spark, ["AB"]), create_mappings_df(spark, [])
        )
