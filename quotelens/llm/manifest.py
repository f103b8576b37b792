"""Merkle manifest: a root digest for a whole corpus and an inclusion proof for every document.

Each source has a Merkle tree over its documents, and the roots of those trees, the *subroots*, form a top-level tree. A
proof is the list of sibling digests on the path from a leaf to the root. Proofs are built by pointer jumping (Wyllie,
1979): every node starts with the path segment to its parent, and each self-join appends the segment of the ancestor it
points to, doubling the distance covered.

Text is hashed during the scan and never shuffled. Sibling leaves share every proof step except the first, so they stay
grouped in one row and are joined to their parent's path last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    sha2,
    signum,
    struct,
)

from quotelens.llm.columns import pack_rows, unpack_rows
from quotelens.operators.joins import salted_join
from quotelens.operators.ordering import number_rows
from quotelens.session import (
    materialize,
    rows_per_task,
    shuffle_partitions,
    repartition_evenly,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SLICES_PER_PARTITION = 4
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: string, after: string>>)"

# Proof segment from the child at index ``slot`` to its parent.
_PROOF_SEGMENT_SQL = f"""if(hashed, array(struct(
    array_join(slice(children.digest, 1, slot), '') AS before,
    array_join(slice(children.digest, slot + 2, size(children)), '') AS after)), {_EMPTY_PROOF_SQL})"""


@dataclass(frozen=True)
class Manifest:
    """Merkle digests of a corpus, all as lowercase hexadecimal SHA-256.

    Attributes:
        root: The Merkle root, or None for an empty corpus.
        sources: One row per ``source``, with its number of ``documents`` and its ``subroot``.
        entries: One row per document, with all its columns except the text, plus ``leaf``, ``subroot`` and ``proof``.
            Each proof step holds the concatenated digests of the siblings ``before`` and ``after`` the node.
    """

    root: str | None
    sources: DataFrame
    entries: DataFrame


def leaf_digest(*fields: Column) -> Column:
    """Hash a document's fields, encoding each as ``<byte length>:<value>`` and null as ``-``."""
    values = (field.cast("string") for field in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. It matches the manifest's root only if the document is unchanged."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["before"], digest, step["after"]), 256),
    )


def _build_parent_level(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Group ``nodes`` into parents. ``index`` is a node's position among its ``tree``'s ``width`` nodes on that level.

    A node is identified by its level and the positions of its first and last leaf. When a tree has a single node left,
    that node is promoted without rehashing, so that all trees have the same height.
    """
    child = struct(
        *(name for name in ("node", "digest", "row") if name in nodes.columns)
    )
    children = array_sort(
        collect_list(child),
        lambda a, b: signum(a.node.first - b.node.first).cast("int"),
    )
    parents = nodes.groupBy("tree", "width", expr(f"index DIV {fan_out} AS index")).agg(
        children.alias("children")
    )
    return parents.selectExpr(
        "tree",
        "index",
        f"(width + {fan_out - 1}) DIV {fan_out} AS width",
        "struct(children[0].node.level + 1 AS level, children[0].node.first AS first,"
        " element_at(children, -1).node.last AS last) AS node",
        "if(width > 1, sha2(array_join(children.digest, ''), 256), children[0].digest) AS digest",
        "width > 1 AS hashed",
        "children",
    )


def _build_tree_levels(
    nodes: DataFrame, max_width: int, fan_out: int
) -> list[DataFrame]:
    """Build and materialize levels above ``nodes``, at least one, until every tree is reduced to a single node."""
    levels = [materialize(_build_parent_level(nodes, fan_out))]
    while fan_out ** len(levels) < max_width:
        levels.append(materialize(_build_parent_level(levels[-1], fan_out)))
    return levels


def _build_ancestor_links(level: DataFrame, subroot_level: int) -> DataFrame:
    """Return one row per child: its parent as ``ancestor``, the ``path`` to it, and its digest if it is a subroot."""
    return level.select("*", posexplode("children").alias("slot", "child")).selectExpr(
        "child.node",
        "node AS ancestor",
        f"{_PROOF_SEGMENT_SQL} AS path",
        f"if(child.node.level = {subroot_level}, child.digest, NULL) AS subroot",
    )


def _jump_pointers(
    links: DataFrame, min_ancestor_level: int, leaves_per_slice: int
) -> DataFrame:
    """Point every node at its ancestor's ancestor.

    The join key is skewed because most nodes soon share a few ancestors. To spread the load, the leaves are split into
    slices, each node joins within the slice of its first leaf, and each ancestor is replicated to every slice it spans.
    """
    ancestor_links = links.filter(col("node.level") >= min_ancestor_level).selectExpr(
        "node AS ancestor",
        f"explode(sequence(node.first DIV {leaves_per_slice}, node.last DIV {leaves_per_slice})) AS slice",
        "struct(ancestor, path, subroot) AS onward",
    )
    # Force a sort-merge join: materialized paths compress so well that Spark would underestimate and broadcast them.
    joined = links.withColumn("slice", expr(f"node.first DIV {leaves_per_slice}")).join(
        ancestor_links.hint("merge"), ["ancestor", "slice"]
    )
    return joined.selectExpr(
        "node",
        "onward.ancestor",
        "concat(path, onward.path) AS path",
        "coalesce(subroot, onward.subroot) AS subroot",
    )


def _paths_to_root(
    levels: list[DataFrame], subroot_level: int, leaf_count: int
) -> DataFrame:
    """Return (node, path, subroot) for each node directly above the leaves."""
    spark = levels[0].sparkSession
    height = len(levels)
    leaves_per_slice = min(
        leaf_count // (_SLICES_PER_PARTITION * shuffle_partitions(spark)) + 1,
        rows_per_task(spark),
    )
    root = levels[-1].selectExpr(
        "node",
        "node AS ancestor",
        f"{_EMPTY_PROOF_SQL} AS path",
        "string(NULL) AS subroot",
    )
    links = reduce(
        DataFrame.union,
        (_build_ancestor_links(level, subroot_level) for level in levels[1:]),
        root,
    )
    distance = 1
    while 1 + distance < height:
        links = materialize(_jump_pointers(links, 1 + distance, leaves_per_slice))
        distance = 2 * distance
    return links.filter("node.level = 1").select("node", "path", "subroot")


def build_manifest(
    documents: DataFrame, fields: Sequence[str] = FIELDS, fan_out: int = 16
) -> Manifest:
    """Build a Merkle manifest whose leaves are the ``leaf_digest`` of each document's ``fields``.

    Within a source, leaves are sorted by doc_id (nulls last), then by digest; duplicate rows each get their own leaf.
    Each group of ``fan_out`` consecutive nodes (the last may be smaller) is replaced by the hash of their concatenated
    digests, until one node remains. Subroots are sorted by source in byte order, nulls first. Null and empty fields
    hash differently. Existing ``leaf``, ``subroot`` and ``proof`` columns are overwritten. An empty input has no root.
    """
    if fan_out < 2:
        raise ValueError("a tree needs a fan-out of at least 2")
    hashed = pack_rows(
        documents,
        leaf_digest(*map(col, fields)).alias("digest"),
        struct("source").alias("origin"),
    )
    hashed = materialize(hashed.withColumn("row", col("row").dropFields("text")))
    leaves = number_rows(
        hashed, ["origin.source", asc_nulls_last("row.doc_id"), "digest"], "place"
    )
    trees = leaves.groupBy("origin").agg(
        F.min("place").alias("start"), count("*").alias("width")
    )
    trees = number_rows(trees, ["start"], "tree")
    tree_stats = trees.selectExpr("count(*)", "sum(width)", "max(width)").first()
    tree_count, leaf_count, max_width = (value or 0 for value in tree_stats)

    nodes = salted_join(
        leaves, trees, ["origin"], "inner", spread_by="place"
    ).withColumns(
        {
            "index": expr("place - start"),
            "node": expr("struct(0 AS level, place AS first, place AS last)"),
        }
    )
    source_levels = _build_tree_levels(nodes, max_width, fan_out)
    subroots = source_levels[-1].selectExpr(
        "0L AS tree", f"{tree_count}L AS width", "tree - 1 AS index", "node", "digest"
    )
    top_levels = _build_tree_levels(subroots, tree_count, fan_out)

    paths = _paths_to_root(source_levels + top_levels, len(source_levels), leaf_count)
    parents = repartition_evenly(source_levels[0], "node").join(
        repartition_evenly(paths, "node").hint("merge"), "node"
    )
    entries = parents.select(
        "*", posexplode("children").alias("slot", "child")
    ).selectExpr(
        "child.row",
        "child.digest AS leaf",
        "subroot",
        f"concat({_PROOF_SEGMENT_SQL}, path) AS proof",
    )
    return Manifest(
        root=top_levels[-1].agg(F.max("digest")).first()[0],
        sources=trees.selectExpr("tree", "origin.source", "width AS documents")
        .join(source_levels[-1].selectExpr("tree", "digest AS subroot"), "tree")
        .drop("tree"),
        entries=unpack_rows(entries, "leaf", "subroot", "proof"),
    )
