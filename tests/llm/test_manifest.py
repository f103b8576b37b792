"""Test the Merkle manifest against a pure-Python reference implementation."""

import hashlib

import pytest
from pyspark.sql.functions import col, expr, lit

from quotelens.llm.manifest import (
    FIELDS,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    id_order,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, values


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the Merkle root of the digests and each digest's proof as (before, after) sibling hashes."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for pos, proof in zip(positions, proofs):
            start = pos - pos % fan_out
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + fan_out]))
            )
        nodes = [
            sha256(*nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        positions = [pos // fan_out for pos in positions]
    return nodes[0], proofs


def reference_manifest(rows, fan_out=16):
    """Return the root and a (row, leaf, subroot, proof) entry per row. Row values must be in `FIELDS` order."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    groups = [
        sorted(
            (row for row in rows if row[1] == source),
            key=lambda row: (id_order(row[0]), plain_leaf(row)),
        )
        for source in sources
    ]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, group)), fan_out) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return root, [
        (row, plain_leaf(row), subroot, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def assert_matches_reference(docs_df, fan_out):
    manifest = build_manifest(docs_df, fan_out=fan_out)
    root, expected = reference_manifest(values(docs_df, *FIELDS), fan_out)
    actual = [
        (row.leaf, row.subroot, list(map(tuple, row.proof)), row.doc_id)
        for row in manifest.entries.collect()
    ]
    assert manifest.root == root
    assert sorted(actual, key=repr) == sorted(
        ((*entry, row[0]) for row, *entry in expected), key=repr
    )
    return manifest


def test_deep_trees_of_uneven_height_match_reference(spark, as_if_large):
    source_sizes = {
        "hot": 70,
        "full": 8,
        "over": 9,
        "lone": 1,
        None: 2,
        "": 3,
        "\uff33": 1,
        "\U0001d412": 2,
    }
    rows = [
        (7 * i % 71, f"text {i}", source)
        for source, size in source_sizes.items()
        for i in range(size)
    ]
    manifest = assert_matches_reference(documents(spark, rows), fan_out=2)
    assert dict(values(manifest.sources, "source", "documents")) == source_sizes
    assert set(values(manifest.sources, "source", "subroot")) == set(
        values(manifest.entries, "source", "subroot")
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumns(
        {"leaf": lit(1), "node": lit("mine")}
    )
    entries_df = assert_matches_reference(docs_df, fan_out=3).entries
    assert entries_df.columns == [
        *(c for c in docs_df.columns if c not in ("text", "leaf")),
        "leaf",
        "subroot",
        "proof",
    ]
    assert {
        row[name]
        for row in entries_df.collect()
        for name in (*CONFLICTING_COLUMNS, "node")
    } == {"mine"}
    assert "Broadcast" not in get_physical_plan(entries_df)


def test_root_is_leaf_for_single_document_and_none_for_empty_input(spark):
    single_doc_df = documents(spark, [(1, "only")])
    manifest = build_manifest(single_doc_df)
    assert values(manifest.entries, "leaf", "subroot", "proof") == [
        (manifest.root, manifest.root, [])
    ]
    empty_manifest = build_manifest(single_doc_df.filter("doc_id < 0"))
    assert (
        empty_manifest.root is None
        and empty_manifest.sources.isEmpty()
        and empty_manifest.entries.isEmpty()
    )
    assert empty_manifest.entries.columns == manifest.entries.columns


def test_proof_verifies_only_unmodified_documents(spark):
    docs_df = documents(
        spark,
        [
            (doc_id, "" if doc_id == 3 else f"text {doc_id}", "web")
            for doc_id in range(40)
        ],
    )
    manifest = build_manifest(docs_df)
    modified_df = docs_df.withColumn(
        "text",
        expr("CASE doc_id WHEN 3 THEN NULL WHEN 17 THEN upper(text) ELSE text END"),
    )
    with_proofs_df = modified_df.join(
        manifest.entries.select("doc_id", "proof"), "doc_id"
    )
    computed_root = compute_root_from_proof(
        leaf_digest(*map(col, FIELDS)), col("proof")
    )
    assert values(with_proofs_df.filter(computed_root != manifest.root), "doc_id") == [
        (3,),
        (17,),
    ]
    with pytest.raises(ValueError, match="fan-out"):
        build_manifest(docs_df, fan_out=1)
