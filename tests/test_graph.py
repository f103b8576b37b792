"""Tests for the graph algorithms against a pure-Python breadth-first search."""

import random
from collections import defaultdict

import pytest

from quotelens.operators import graph
from tests.support import values


def generate_random_edges(seed, num_nodes=60, count=75):
    rng = random.Random(seed)
    return [
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(count)
    ]


def make_chain_edges(length):
    return [(f"n{index}", f"n{index + 1}") for index in range(length)]


GRAPHS = {
    "empty": [],
    "random": generate_random_edges(1),
    "ring with a tail and a self-loop": [
        *make_chain_edges(45),
        ("n40", "n0"),
        ("n45", "n45"),
        ("n3", "n3"),
    ],
    "two rings joined one way": [
        ("n0", "n1"),
        ("n1", "n0"),
        ("n1", "x"),
        ("x", "n2"),
        ("n2", "n3"),
        ("n3", "n2"),
    ]
    * 2,
    "hub": [(f"n{index}", "hub") for index in range(300)] + [("hub", "n0")],
}


def reference_distances(edges, root):
    distances, frontier = {root: 0}, [root]
    for node in frontier:
        for target in (
            dst for src, dst in edges if src == node and dst not in distances
        ):
            distances[target] = distances[node] + 1
            frontier.append(target)
    return distances


def collect_components(components_df):
    nodes_by_component = defaultdict(list)
    for node, component in values(components_df):
        nodes_by_component[component].append(node)
    return set(map(tuple, nodes_by_component.values()))


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def create_roots_df(spark, *roots):
    return spark.createDataFrame([(root,) for root in roots], "root string")


@pytest.mark.parametrize("name", GRAPHS)
def test_reachable_returns_shortest_path_distances(spark, name):
    roots = ("n0", "n0", "n1", "n7", "alone")
    edges = GRAPHS[name]
    expected = sorted(
        (root, node, hops)
        for root in set(roots)
        for node, hops in reference_distances(edges, root).items()
    )
    assert (
        values(
            graph.reachable(
                create_roots_df(spark, *roots), create_edges_df(spark, edges)
            )
        )
        == expected
    )


def test_reachable_matches_reference_when_high_degree_node_is_split(spark, as_if_large):
    edges = [
        *make_chain_edges(6),
        *(("n2", f"leaf{index}") for index in range(100)),
        ("leaf7", "n0"),
        ("leaf9", "end"),
    ] * 2
    expected = sorted(
        (root, node, hops)
        for root in ("n0", "n4")
        for node, hops in reference_distances(edges, root).items()
    )
    assert (
        values(
            graph.reachable(
                create_roots_df(spark, "n0", "n4"), create_edges_df(spark, edges)
            )
        )
        == expected
    )


def test_reachable_handles_deep_diamond_graph_without_enumerating_paths(spark):
    edges = [
        (f"{a}{level}", f"{b}{level + 1}")
        for level in range(140)
        for a in "nm"
        for b in "nm"
    ]
    reachable_df = graph.reachable(
        create_roots_df(spark, "n0"), create_edges_df(spark, edges)
    )
    assert dict(values(reachable_df, "node", "hops")) == reference_distances(
        edges, "n0"
    )


def test_reachable_raises_when_max_hops_is_exceeded(spark):
    roots_df = create_roots_df(spark, "n0")
    edges_df = create_edges_df(spark, make_chain_edges(6))
    assert graph.reachable(roots_df, edges_df, max_hops=6).count() == 7
    with pytest.raises(graph.DepthLimitError):
        graph.reachable(roots_df, edges_df, max_hops=5)


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components_ignore_direction(spark, name):
    undirected_edges = [
        (a, b)
        for src, dst in GRAPHS[name]
        if src != dst
        for a, b in ((src, dst), (dst, src))
    ]
    expected = {
        tuple(sorted(reference_distances(undirected_edges, node)))
        for node in {src for src, _ in undirected_edges}
    }
    assert (
        collect_components(
            graph.connected_components(create_edges_df(spark, GRAPHS[name]))
        )
        == expected
    )


@pytest.mark.parametrize("name", GRAPHS)
def test_find_cycles_groups_nodes_by_strongly_connected_component(spark, name):
    edges = GRAPHS[name]
    reachable_from = {
        node: reference_distances(edges, node) for edge in edges for node in edge
    }
    cycle_nodes = {src for src, dst in edges if src in reachable_from[dst]}
    expected = {
        tuple(
            sorted(
                other for other in reachable_from[node] if node in reachable_from[other]
            )
        )
        for node in cycle_nodes
    }
    assert (
        collect_components(graph.find_cycles(create_edges_df(spark, edges))) == expected
    )
