"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact Hamming distance search.

Fingerprints that differ in at most r bits match on at least one of any r + 1 disjoint bit sets, so comparisons are
limited to *buckets* that match on such a set (Manku, Jain and Das Sarma, 2007). Oversized buckets are split recursively
on their remaining bits, which bounds the bucket size without missing any pair.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, xxhash64

from quotelens.llm.arrays import rebatch_by_group
from quotelens.llm.bit_slices import (
    BITS,
    words_to_bits,
    find_pairs_within_radius,
    bits_to_words,
)
from quotelens.llm.columns import (
    distinct_rows,
    id_sort_key,
    apply_text_kernel,
    row_key,
    unpack_rows,
)
from quotelens.operators.graph import connected_components
from quotelens.operators.joins import broadcast_if_small, salted_join
from quotelens.operators.union_find import merge_labels
from quotelens.session import materialize

_HASH_SEED = 42


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), BITS), dtype=bool)
    for row, text in enumerate(texts.to_pylist()):
        words = (text or b"").lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)),
            np.uint64,
        )
        majority_bits[row] = (
            words_to_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
        )
    return pa.array(bits_to_words(majority_bits).view(np.int64))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a bigint, setting each bit that is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a word shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return apply_text_kernel(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
        text.cast("binary"),
    )


def _extend_mask(mask: int, radius: int) -> list[int]:
    """Return ``radius + 1`` signed masks, each extending ``mask`` with a disjoint subset of its unset bits."""
    free_bits = [
        -(1 << bit) if bit == BITS - 1 else 1 << bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [mask | sum(free_bits[i :: radius + 1]) for i in range(radius + 1)]


def hamming_buckets(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return (bucket, fingerprint) rows where distinct fingerprints within ``radius`` share a bounded-size bucket."""
    # A bucket with over 2**radius distinct fingerprints has at least radius + 1 free bits, so it can always be split.
    max_rows = max(bucket_rows, 2**radius)
    pending, masks, bucket_dfs = (
        fingerprints.selectExpr("fingerprint", "0L AS mask"),
        [0],
        [],
    )
    while masks:
        entries = (
            f"{mask}L, array({', '.join(f'{m}L' for m in _extend_mask(mask, radius))})"
            for mask in masks
        )
        rows = pending.selectExpr(
            "fingerprint", f"explode(map({', '.join(entries)})[mask]) AS mask"
        )
        rows = rows.withColumn("bits", expr("fingerprint & mask"))
        oversized = materialize(
            rows.groupBy("mask", "bits").count().filter(col("count") > max_rows)
        )
        oversized_counts = dict(oversized.groupBy("mask").count().collect())
        if masks := list(oversized_counts):
            oversized = broadcast_if_small(oversized, sum(oversized_counts.values()))
            pending = materialize(rows.join(oversized, ["mask", "bits"], "left_semi"))
            rows = rows.join(oversized, ["mask", "bits"], "left_anti")
        bucket_dfs.append(
            rows.select(xxhash64("mask", "bits").alias("bucket"), "fingerprint")
        )
    return reduce(DataFrame.union, bucket_dfs)


def _spanning_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each bucket's pairs within ``radius``, with at most one edge per fingerprint."""
    for batch, offsets in rebatch_by_group(batches, "bucket"):
        fingerprints = batch["fingerprint"].to_numpy()
        labels = np.arange(len(batch))
        for left, right in find_pairs_within_radius(
            fingerprints.view(np.uint64), offsets, radius
        ):
            labels = merge_labels(labels, left, right)
        has_parent = labels != np.arange(len(batch))
        yield pa.record_batch(
            {"src": fingerprints[has_parent], "dst": fingerprints[labels[has_parent]]}
        )


def hamming_components(
    fingerprints: DataFrame, radius: int = 3, bucket_rows: int = 16_384
) -> DataFrame:
    """Return (fingerprint, component) for each of the distinct ``fingerprints`` within ``radius`` bits of another."""
    if not 0 <= radius < BITS // 2:
        raise ValueError(f"the radius must lie between 0 and {BITS // 2 - 1} bits")
    buckets = hamming_buckets(fingerprints, radius, bucket_rows)
    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    edges = sorted_buckets.mapInArrow(
        partial(_spanning_edges, radius=radius), "src bigint, dst bigint"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return (key, fingerprint) per input row and (fingerprint, component, first) per distinct fingerprint."""
    rows = materialize(
        documents.select(
            row_key(documents), simhash(col("text"), shingle_words).alias("fingerprint")
        )
    )
    first_row = F.min(struct(id_sort_key("key.doc_id").alias("place"), "key")).alias(
        "first"
    )
    fingerprints = materialize(rows.groupBy("fingerprint").agg(first_row))
    clusters = fingerprints.join(
        hamming_components(fingerprints, radius), "fingerprint", "left"
    )
    return rows, clusters.withColumn("component", coalesce("component", "fingerprint"))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row, connecting fingerprints within ``radius`` bits.

    ``component_id`` is the smallest doc_id in the connected component, and is null only if all its ids are null. Texts
    with no words have fingerprint 0 and are matched normally. Rows with the same id are still matched on text only.
    """
    rows, clusters = _cluster_fingerprints(
        documents.select("doc_id", "text"), shingle_words, radius
    )
    clusters = materialize(clusters)
    component_ids = clusters.groupBy("component").agg(
        F.min("first.key.doc_id").alias("component_id")
    )
    labels = salted_join(
        clusters, component_ids, ["component"], "inner", spread_by="fingerprint"
    )
    joined = salted_join(
        rows,
        labels.select("fingerprint", "component_id"),
        ["fingerprint"],
        "inner",
        spread_by="key",
    )
    return joined.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per group in ``near_duplicate_groups``, choosing by smallest id, then smallest digest."""
    _, clusters = _cluster_fingerprints(documents, shingle_words, radius)
    keys_to_keep = materialize(
        clusters.groupBy("component")
        .agg(F.min("first")["key"].alias("key"))
        .select("key")
    )
    return unpack_rows(distinct_rows(documents).join(keys_to_keep, "key"))
