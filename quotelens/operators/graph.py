"""Graph algorithms over an edge table with the non-null columns ``src`` and ``dst``.

Each algorithm iterates joins and aggregations and checkpoints its state to shared storage after every pass, so a lost
executor costs at most one pass. Adjacency lists are never collected, and joins count their keys first to detect skew,
so that a high-degree node, or one reached from very many roots, is split across tasks.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from quotelens.operators.joins import skew_join, salted_join
from quotelens.operators.union_find import label_components
from quotelens.session import run_in_parallel, materialize, rows_per_task

_MAX_HOPS_PER_PASS = 6
_MAX_UNION_WIDTH = 16


class DepthLimitError(RuntimeError):
    """Raised when a search finds nodes beyond its depth limit."""


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, edge_attrs: list[str], hops: int
) -> DataFrame:
    """Expand the frontier by up to ``hops`` edges in one chain of joins, returning a row per ``hop`` of each path."""
    paths = frontier
    hop_cols = []
    flagged_edges = edges.withColumn("onward", lit(True))
    for hop in range(1, hops + 1):
        hop_expr = f"if(onward, struct({', '.join(['dst', *edge_attrs])}, {hop} AS hop), NULL) AS hop{hop}"
        paths = paths.join(flagged_edges, "node", "left").selectExpr(
            "root", "dst AS node", *hop_cols, hop_expr
        )
        hop_cols.append(f"hop{hop}")
    return paths.selectExpr("root", f"inline(array({', '.join(hop_cols)}))").filter(
        "hop IS NOT NULL"
    )


def _expand_frontier_broadcast(
    frontier: DataFrame, edges: DataFrame, edge_attrs: list[str], hops: int
) -> DataFrame:
    """Like ``_expand_frontier``, but broadcast a frontier known to stay small to avoid shuffling a large edge table."""
    steps = []
    for hop in range(1, hops + 1):
        traversed = edges.join(broadcast(frontier.select("root", "node")), "node")
        steps.append(traversed.selectExpr("root", "dst", *edge_attrs, f"{hop} AS hop"))
        frontier = steps[-1].withColumnRenamed("dst", "node")
    return _union(steps)


def reachable(
    roots: DataFrame, edges: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Search breadth-first from each ``root``, returning (root, node, hops) per node reached, the start at 0 hops.

    Additional edge columns are passed through, giving a node one row per distinct set of values it is reached with.
    An edge with a null ``dst`` produces a row but is not traversed further. If ``roots`` has a ``node`` column, the
    search starts from those nodes instead of the root itself.

    Visited nodes are tracked rather than paths, so cycles terminate and converging paths do not fan out. Depth is
    unlimited by default; exceeding ``max_hops`` raises ``DepthLimitError`` instead of returning a partial result.
    """
    spark = roots.sparkSession
    edge_attrs = [name for name in edges.columns if name not in ("src", "dst")]
    edges, start_col = edges.withColumnRenamed("src", "node").distinct(), (
        "node" if "node" in roots.columns else "root"
    )
    start = frontier = roots.selectExpr(
        "root", f"{start_col} AS node", "0 AS hops"
    ).distinct()
    edges, max_out_degree, frontier_size = run_in_parallel(
        spark,
        lambda: materialize(edges),
        lambda: edges.groupBy("node").count().agg(F.max("count")).first()[0] or 0,
        frontier.count,
    )

    def keep_min_hops(df: DataFrame) -> DataFrame:
        return df.groupBy("root", "node", *edge_attrs).agg(F.min("hops").alias("hops"))

    pass_results = []
    depth = 0
    is_large_graph = edges.count() > rows_per_task(spark)
    while frontier_size or not pass_results:
        # Take as many hops per pass as fit in one task under worst-case fan-out. If none fit, use a skew join.
        safe_hops = sum(
            frontier_size * max_out_degree ** (hop + 1) <= rows_per_task(spark)
            for hop in range(_MAX_HOPS_PER_PASS)
        )
        if safe_hops:
            steps = (
                _expand_frontier_broadcast if is_large_graph else _expand_frontier
            )(frontier, edges, edge_attrs, safe_hops)
        else:
            steps = skew_join(frontier, [edges], "node", "inner").selectExpr(
                "root", "dst", *edge_attrs, "1 AS hop"
            )
        discovered = keep_min_hops(
            steps.selectExpr(
                "root", "dst AS node", *edge_attrs, f"{depth} + hop AS hops"
            )
        )
        depth += safe_hops or 1
        if pass_results:
            visit_key = struct("root", "node", *edge_attrs).alias("arrival")
            visited = _union(pass_results)
            if is_large_graph and frontier_size <= rows_per_task(spark):
                visited = visited.join(
                    broadcast(frontier.select("root")), "root", "left_semi"
                )
            discovered = discovered.select("*", visit_key).join(
                visited.select(visit_key), "arrival", "left_anti"
            )
        pass_results.append(materialize(discovered.drop("arrival")))
        frontier = (
            pass_results[-1]
            .filter(f"hops = {depth} AND node <> root")
            .drop(*edge_attrs)
        )
        frontier_size = frontier.count()
        if max_hops is not None and depth > max_hops:
            distances = (
                _union(pass_results)
                .filter("node <> root")
                .groupBy("root", "node")
                .agg(F.min("hops").alias("hops"))
            )
            if not distances.filter(col("hops") > max_hops).isEmpty():
                raise DepthLimitError(
                    f"some nodes lie more than {max_hops} hops from their root"
                )
        if len(pass_results) == _MAX_UNION_WIDTH:
            pass_results = [materialize(_union(pass_results))]
    return keep_min_hops(
        _union(pass_results).unionByName(start, allowMissingColumns=True)
    )


def _bidirectional_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(src, dst, true AS forward), struct(dst AS src, src AS dst, false AS forward)))"
    )


def _with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from (node, label) to materialized edges, dropping any missing a label."""
    labelled = edges
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        lookup = labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label")
        labelled = salted_join(
            labelled,
            lookup,
            [endpoint],
            "inner",
            spread_by=other_endpoint,
            counted_on=edges,
        )
    return labelled


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) per node linked to another, ignoring direction. The component id is a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its neighbour with the lowest
    hash, which shrinks the graph by a constant factor per pass regardless of its diameter. Once the contracted
    edges fit in a single task, that task finishes with union-find.
    """
    edges = materialize(edges.select("src", "dst").filter("src <> dst").distinct())
    label_maps = []
    for iteration in itertools.count():
        src_hash = f"xxhash64({iteration}, src)"
        dst_hash = f"xxhash64({iteration}, dst)"
        min_label = expr(
            f"min_by(if({src_hash} < {dst_hash}, src, dst), least({src_hash}, {dst_hash})) AS label"
        )
        label_maps.append(
            materialize(
                _bidirectional_edges(edges)
                .groupBy(col("src").alias("node"))
                .agg(min_label)
            )
        )
        contracted = _with_endpoint_labels(edges, label_maps[-1]).filter(
            "src_label <> dst_label"
        )
        edges = materialize(
            contracted.selectExpr(
                "least(src_label, dst_label) AS src",
                "greatest(src_label, dst_label) AS dst",
            ).distinct()
        )
        edge_count = edges.count()
        if edge_count <= rows_per_task(edges.sparkSession):
            break
    if edge_count:
        label_maps.append(
            materialize(
                edges.coalesce(1).mapInArrow(label_components, label_maps[-1].schema)
            )
        )

    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        labels = salted_join(
            label_map, final_labels, ["label"], "left", spread_by="node"
        )
        labels = labels.selectExpr("node", "coalesce(final, label) AS label")
    return labels.withColumnRenamed("label", "component")


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop edges whose ``src`` has in-degree 0 or whose ``dst`` has out-degree 0; they cannot be part of a cycle."""
    internal_nodes = (
        _bidirectional_edges(edges)
        .groupBy(col("src").alias("node"))
        .agg(expr("bool_or(forward) AND bool_or(NOT forward) AS label"))
        .filter("label")
    )
    return _with_endpoint_labels(edges, materialize(internal_nodes)).select(
        "src", "dst"
    )


def _propagate_min_labels(edges: DataFrame, salt: int) -> DataFrame:
    """Label each node with its lowest-hash ancestor and descendant, including the node itself.

    In addition to its neighbours' labels, each node takes its own label's label (pointer jumping), which propagates
    a label along a chain in far fewer passes than the chain has edges.
    """
    bidirectional = _bidirectional_edges(edges)
    initial_label = f"struct(xxhash64({salt}, src) AS hash, src AS id) AS lowest"
    labels = (
        bidirectional.selectExpr("forward", "src", initial_label)
        .union(bidirectional.selectExpr("NOT forward", "src", initial_label))
        .distinct()
    )
    labels = materialize(labels)
    while True:
        shortcuts = labels.selectExpr("lowest.id AS src", "src AS dst", "forward")
        messages = salted_join(
            bidirectional.unionByName(shortcuts),
            labels,
            ["forward", "src"],
            "inner",
            spread_by="dst",
        )
        labels = materialize(
            messages.selectExpr("forward", "dst AS src", "lowest")
            .unionByName(
                labels.selectExpr("forward", "src", "lowest", "lowest AS before"),
                allowMissingColumns=True,
            )
            .groupBy("forward", "src")
            .agg(
                expr("min(lowest) AS lowest"),
                expr("min(lowest) < min(before) AS changed"),
            )
        )
        if labels.filter("changed").isEmpty():
            label_pair = "struct(max(if(forward, lowest.id, NULL)) AS ancestor, max(if(forward, NULL, lowest.id)) AS heir)"
            return materialize(
                labels.groupBy(col("src").alias("node")).agg(
                    expr(f"{label_pair} AS label")
                )
            )


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return (node, component) per node on a cycle. Each strongly connected component is identified by a member node.

    All nodes of a component share the same lowest-hash ancestor and descendant. If those are the same node, the
    component is resolved; otherwise, edges between differently labelled nodes are removed and the remaining graph is
    searched again.
    """
    self_loops = (
        edges.filter("src = dst")
        .selectExpr("src AS node", "src AS component")
        .distinct()
    )
    edges = edges.select("src", "dst").filter("src <> dst").distinct()
    components = []
    for iteration in itertools.count():
        edges = materialize(_trim_dangling_edges(edges))
        same_label_edges = materialize(
            _with_endpoint_labels(
                edges, _propagate_min_labels(edges, iteration)
            ).filter("src_label = dst_label")
        )
        is_resolved = expr("src_label.ancestor = src_label.heir")
        components.append(
            same_label_edges.filter(is_resolved).selectExpr(
                "src AS node", "src_label.ancestor AS component"
            )
        )
        edges = same_label_edges.filter(~is_resolved).select("src", "dst")
        if edges.isEmpty():
            break
    members = _union(components).distinct()
    return members.unionByName(self_loops.join(members, "node", "left_anti"))
