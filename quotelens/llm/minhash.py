"""Near-duplicate clustering of text segments using MinHash LSH (Broder, 1997) with exact candidate verification."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    struct,
    xxhash64,
)

from quotelens.llm.arrays import chain_hashes, rolling_reduce, mix64, rebatch_by_group
from quotelens.llm.bundles import Bundles
from quotelens.operators.graph import connected_components
from quotelens.operators.joins import salted_join
from quotelens.session import materialize

_SLICE_BYTES = 2 << 20
# For groups up to this size, intersecting shingle sets is cheaper than building bitmasks.
_SMALL_GROUP_SIZE = 12


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective (bands, rows) that achieves ``recall`` for pairs exactly at ``threshold``."""
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    for rows in range(max_hashes, 0, -1):
        bands = math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the Jaccard similarity of ASCII-lowercased word shingles must be at least ``threshold``.

    Attributes:
        recall: Minimum probability that such a pair collides in a band. The probability rises quickly with similarity.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    max_hashes: int = 70

    def shingles(self, words: Sequence[bytes]) -> Iterator[tuple[bytes, ...]]:
        """Return every window of ``shingle_words`` consecutive words, in order."""
        return zip(*(words[offset:] for offset in range(self.shingle_words)))

    def _reached(self, intersection_size: int, left_size: int, right_size: int) -> bool:
        return (
            intersection_size / (left_size + right_size - intersection_size)
            >= self.threshold
        )

    def alike(self, left: Sequence[bytes], right: Sequence[bytes]) -> bool:
        """Return whether the exact Jaccard similarity of two lowercased word sequences meets the threshold."""
        left_shingles = set(self.shingles(left))
        right_shingles = set(self.shingles(right))
        return self._reached(
            len(left_shingles & right_shingles), len(left_shingles), len(right_shingles)
        )

    def bands(
        self, word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a row of band hashes for each [start, end) range of ``word_hashes``. Ranges may overlap."""
        num_bands, rows = tune_bands(self.threshold, self.recall, self.max_hashes)
        shingles = np.pad(
            (
                mix64(rolling_reduce(word_hashes, self.shingle_words, chain_hashes))
                >> 32
            ).astype(np.uint32),
            (0, 1),
        )
        bounds = np.stack([starts, ends - self.shingle_words + 1], axis=1).ravel()
        seeds = (
            mix64(np.arange(1, num_bands * rows + 1, dtype=np.uint64))
            .view(np.uint32)
            .reshape(num_bands, rows, 2)
        )

        def hash_band(index: int) -> np.ndarray:
            permuted = (
                (shingles ^ salt) * (factor | 1) for salt, factor in seeds[index]
            )
            min_hashes = (
                np.minimum.reduceat(hashes, bounds)[::2] for hashes in permuted
            )
            return reduce(
                chain_hashes, min_hashes, np.full(len(starts), index, np.uint64)
            )

        return np.stack([hash_band(index) for index in range(num_bands)], axis=1).view(
            np.int64
        )

    def spanning_links(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield index pairs that form a spanning forest of the texts' exact similarity graph."""
        shingles = [set(self.shingles(text.lower().split())) for text in texts]
        if len(texts) <= _SMALL_GROUP_SIZE:
            sets = shingles
            cardinality = len
            candidate_masks = [(1 << i) - 1 for i in range(len(texts))]
        else:
            (sets, candidate_masks), cardinality = (
                _build_prefix_filter_masks(shingles, self.threshold),
                int.bit_count,
            )
        cluster_masks = [1 << i for i in range(len(texts))]
        parents = list(range(len(texts)))
        for current, candidates in enumerate(candidate_masks):
            while candidates:
                other = candidates.bit_length() - 1
                candidates ^= 1 << other
                if self._reached(
                    cardinality(sets[other] & sets[current]),
                    len(shingles[other]),
                    len(shingles[current]),
                ):
                    yield other, current
                    while parents[other] != other:
                        other = parents[other]
                    parents[other], cluster_masks[current] = (
                        current,
                        cluster_masks[current] | cluster_masks[other],
                    )
                    candidates &= ~cluster_masks[other]


def _build_prefix_filter_masks(
    sets: Sequence[set], threshold: float
) -> tuple[list[int], list[int]]:
    """Return two bitmasks per set: its members that occur in other sets, and the earlier sets that may match it.

    Uses prefix filtering: similar sets must overlap in their rarest few members (Chaudhuri, Ganti and Kaushik, 2006),
    so texts that share only boilerplate are never compared.
    """
    counts = Counter(itertools.chain.from_iterable(sets))
    bit_index = dict(
        zip(
            sorted((item for item in counts if counts[item] > 1), key=counts.get),
            itertools.count(1),
        )
    )
    member_masks = []
    candidate_masks = []
    inverted_index = defaultdict(int)
    for set_index, members in enumerate(sets):
        ranks = np.sort(list(map(bit_index.get, members, itertools.repeat(0))))
        bits = np.zeros(len(bit_index) + 1, bool)
        bits[ranks] = True
        member_masks.append(int.from_bytes(np.packbits(bits[1:]).tobytes(), "little"))
        candidate_masks.append(0)
        for rank in filter(
            None, ranks[: len(ranks) - math.floor(threshold * len(ranks)) + 1].tolist()
        ):
            candidate_masks[-1] |= inverted_index[rank]
            inverted_index[rank] |= 1 << set_index
    return member_masks, candidate_masks


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, "tile"):
        texts, nodes = batch["excerpt"].to_pylist(), batch["node"].to_numpy()
        index_pairs = [
            (start + src, start + dst)
            for start, stop in itertools.pairwise(offsets.tolist())
            for src, dst in likeness.spanning_links(texts[start:stop])
        ]
        edges = nodes[np.array(index_pairs, dtype=np.int64).reshape(-1, 2)]
        yield pa.record_batch({"src": edges[:, 0], "dst": edges[:, 1]})


def _find_verified_edges(
    bundles: Bundles, members: DataFrame, tiles: Column, likeness: SimilarityConfig
) -> DataFrame:
    """Return verified (src, dst) edges between members that share at least one of their ``tiles``."""
    texts = bundles.with_excerpts(
        members.select("node", "bundle", "start", "end", tiles.alias("tiles"))
    )
    tiled = texts.select(explode("tiles").alias("tile"), "node", "excerpt").repartition(
        "tile"
    )
    verify = partial(_verify_candidates, likeness=likeness)
    # Sort on every column so that a retried task produces the same edges.
    return tiled.sortWithinPartitions("tile", "node", "excerpt").mapInArrow(
        verify, "src bigint, dst bigint"
    )


def _slices(slice_rows: int) -> Column:
    """Return the number of slices a group needs to bound both the rows and the bytes per slice."""
    return ceil(
        greatest(
            count("*") / slice_rows, F.sum(col("end") - col("start")) / _SLICE_BYTES
        )
    )


def _find_band_collisions(segments: DataFrame, slice_rows: int) -> DataFrame:
    """Return one row per colliding segment and LSH bucket, deduplicating buckets with identical members."""
    members = segments.select(
        "node", "bundle", "start", "end", explode("bands").alias("band")
    )
    fingerprint = [
        F.min("node").alias("low"),
        F.max("node").alias("high"),
        bit_xor(xxhash64("node")).alias("sum"),
    ]
    buckets = (
        members.groupBy("band")
        .agg(*fingerprint, _slices(slice_rows).alias("slices"))
        .filter("low < high")
    )
    distinct_buckets = buckets.groupBy("low", "high", "sum", "slices").agg(
        F.min("band").alias("band")
    )
    # Buckets grow with the corpus, so never broadcast them. They fit a shuffle hash join, which avoids sorting members.
    distinct_buckets = materialize(distinct_buckets.select("band", "slices")).hint(
        "shuffle_hash"
    )
    return materialize(
        salted_join(members, distinct_buckets, ["band"], "inner", spread_by="node")
    )


def _assign_unmatched_tiles(
    members: DataFrame, labels: DataFrame, slice_rows: int
) -> DataFrame:
    """Add ``tiles`` that pair each member outside a sliced bucket's largest cluster with every other bucket member."""
    members = materialize(
        members.join(labels, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    cluster_sizes = members.groupBy("band", "component").count()
    main_clusters = cluster_sizes.groupBy("band").agg(
        F.max(struct("count", "component"))["component"].alias("main")
    )
    members = materialize(
        salted_join(members, main_clusters, ["band"], "inner", spread_by="node")
    )
    unmatched_slices = (
        members.filter("component <> main")
        .groupBy("band")
        .agg(_slices(slice_rows).alias("stray_slices"))
    )
    member_tiles = "transform(sequence(0L, stray_slices - 1), other -> xxhash64(band, pmod(draw, slices), other))"
    unmatched_tiles = "transform(sequence(0L, slices - 1), other -> xxhash64(band, other, pmod(draw, stray_slices)))"
    tiles = expr(
        f"if(component = main, {member_tiles}, array_union({member_tiles}, {unmatched_tiles}))"
    )
    return salted_join(
        members, unmatched_slices, ["band"], "inner", spread_by="node"
    ).withColumn("tiles", tiles)


def cluster_near_duplicates(
    bundles: Bundles, segments: DataFrame, likeness: SimilarityConfig, slice_rows: int
) -> DataFrame:
    """Return (node, component) for near-duplicates in the materialized ``segments`` (node, bundle, start, end, bands).

    Buckets larger than ``slice_rows`` are first verified slice by slice. This is cheap and, because each band is sliced
    differently, still merges a large group of near-duplicates into one cluster. Only the members outside that cluster
    are then compared with the whole bucket, so no connection between colliding segments is missed.
    """
    members = _find_band_collisions(segments, slice_rows).withColumn(
        "draw", xxhash64("band", "node")
    )
    slice_tiles = expr("array(xxhash64(band, pmod(draw, slices)))")
    labels = connected_components(
        _find_verified_edges(bundles, members, slice_tiles, likeness)
    )
    sliced_members = members.filter("slices > 1")
    if sliced_members.isEmpty():
        return labels
    labels = materialize(labels)
    retiled = _assign_unmatched_tiles(sliced_members, labels, slice_rows).withColumn(
        "node", col("component")
    )
    merged = connected_components(
        _find_verified_edges(bundles, retiled, col("tiles"), likeness)
    ).toDF("component", "merged")
    relabelled = salted_join(labels, merged, ["component"], "left", spread_by="node")
    # A first-pass component id is one of its own nodes and is already in ``relabelled``, so add only unlabelled nodes.
    new_labels = merged.selectExpr("component AS node", "merged").join(
        labels, "node", "left_anti"
    )
    return relabelled.selectExpr(
        "node", "coalesce(merged, component) AS component"
    ).union(new_labels)
