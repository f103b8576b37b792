"""Exact substring deduplication with suffix arrays, based on Lee et al. (2022).

A whole corpus is too large to suffix-sort on one machine, so *windows* (byte strings of the minimum match length) are
partitioned by content. Identical windows land in the same shard, and each shard builds its own suffix array.

1. A window's *anchor* is its minimizer: the lowest-hash substring of about two thirds of its length. Identical windows
   have identical anchors, so a window whose anchor appears in no other row cannot be a duplicate and is skipped.
2. The anchor determines the partition key, or *route*. Adjacent windows usually share one and form a single *passage*.
3. Passages are deduplicated, and each shard sorts the suffixes of its distinct passages. Suffixes that start with the
   same window sort next to each other, which identifies the first document containing each window.
4. Each passage occurrence joins to one result: the earliest drops spans found in earlier documents, and later
   occurrences are removed entirely.

Anchor hashes are only used for partitioning: a collision adds work but does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, sequence, when

from quotelens.llm import arrays
from quotelens.llm.bundles import Bundle, Bundles
from quotelens.llm.census import Marks, count_shared_hashes
from quotelens.llm.columns import MAX_ID
from quotelens.llm.induced_sort import suffix_array
from quotelens.llm.spill import SpillConfig, SpooledArray
from quotelens.operators.joins import broadcast_if_small, salted_join
from quotelens.session import materialize, shared_folder

_ANCHOR_LENGTH_RATIO = 0.64
_ZONE_BYTES = 1 << 14
_PASSAGE_WINDOWS = 1 << 12

# Anchors above this frequency are partitioned by their own hash, which spreads heavily duplicated text across shards.
_HOT_ANCHOR_THRESHOLD = 256

_DIGEST = np.dtype("V16")
_PASSAGE_DIGEST = f"unhex(left(sha2(passage, 256), {2 * _DIGEST.itemsize})) AS digest"


def _anchor_bytes(length: int) -> int:
    return math.ceil(_ANCHOR_LENGTH_RATIO * length)


class _Segments:
    """A bundle's windows, grouped into runs that share an anchor and fall within one chunk of one text.

    Attributes:
        starts, stops: The half-open range of window start positions for each run.
        stretches: The id of the chunk of ``_PASSAGE_WINDOWS`` windows that contains each run.
    """

    def __init__(self, bundle: Bundle, length: int) -> None:
        anchor_bytes = _anchor_bytes(length)
        size = len(bundle.data)
        word_bytes = min(anchor_bytes, 8)
        words = np.ndarray(
            size, "<u8", np.pad(bundle.data, (0, 8)), strides=1
        ) << np.uint64(64 - 8 * word_bytes)
        hashes = arrays.rolling_reduce(
            words, anchor_bytes, arrays.chain_hashes, word_bytes
        )
        anchors = arrays.rolling_reduce(hashes, length - anchor_bytes + 1, np.minimum)

        window_counts = np.maximum(np.diff(bundle.offsets) - length + 1, 0)
        chunk_counts = -(-window_counts // _PASSAGE_WINDOWS)
        chunk_starts = np.repeat(bundle.offsets[:-1], chunk_counts)
        chunk_starts += _PASSAGE_WINDOWS * arrays.concat_ranges(
            np.zeros_like(window_counts), chunk_counts
        )
        text_stops = bundle.offsets[:-1] + window_counts
        is_boundary = np.zeros(size + 1, dtype=bool)
        is_boundary[
            np.concatenate([arrays.run_offsets(anchors), chunk_starts, text_stops])
        ] = True

        boundaries = np.flatnonzero(is_boundary)
        rows = bundle.rows_at(boundaries[:-1])
        within_text = boundaries[:-1] < text_stops[rows]
        self.starts = boundaries[:-1][within_text]
        self.stops = boundaries[1:][within_text]
        self.stretches = np.searchsorted(chunk_starts, self.starts, side="right")
        self.marks = Marks(
            anchors[self.starts], rows[within_text], self.starts // _ZONE_BYTES
        )


def _extract_candidate_passages(
    bundle: Bundle, anchor_counts: pa.Table, length: int
) -> pa.Table:
    segments = _Segments(bundle, length)
    counts, default_routes = segments.marks.read(anchor_counts)
    routes = np.where(
        counts > _HOT_ANCHOR_THRESHOLD,
        segments.marks.hashes.view(np.int64),
        default_routes,
    )
    run_offsets = arrays.run_offsets(routes, counts > 0, segments.stretches)
    is_shared = counts[run_offsets[:-1]] > 0
    first = run_offsets[:-1][is_shared]
    last = run_offsets[1:][is_shared] - 1
    starts = segments.starts[first]
    ends = segments.stops[last] + length - 1
    passages = pa.array(bundle.excerpts(starts, ends), pa.binary())
    return pa.table(
        {**bundle.addresses(starts, ends), "route": routes[first], "passage": passages}
    )


class _Shard:
    """A task's passages concatenated into one text, with each byte stored as its value plus one."""

    def __init__(self, batches: Iterable[pa.RecordBatch], spill: SpillConfig) -> None:
        spools = [
            SpooledArray(spill, dtype)
            for dtype in (np.uint16, np.int64, _DIGEST, np.int64, np.int64)
        ]
        text, offsets, digests, earliest, latest = spools
        size = 0
        for batch in batches:
            data, batch_offsets = arrays.flat_bytes(batch["passage"])
            text.append(data + np.uint16(1))
            offsets.append(size + batch_offsets[:-1])
            digests.append(arrays.flat_bytes(batch["digest"])[0].view(_DIGEST))
            earliest.append(batch["earliest"].to_numpy())
            latest.append(batch["latest"].to_numpy())
            size += len(data)
        text.append(np.zeros(1))
        offsets.append(np.array([size]))
        self.text, self.offsets, self.digests, self.earliest, self.latest = (
            spool.finish() for spool in spools
        )
        self._spill = spill

    def windows(self, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (positions, passage indices) per block for the windows that do not cross a passage boundary."""
        for block in self._spill.blocks(len(self.text) - 1):
            first, last = (
                np.searchsorted(
                    self.offsets, [block.start, block.stop - 1], side="right"
                )
                - 1
            )
            starts = np.maximum(self.offsets[first : last + 1], block.start)
            stops = np.minimum(
                self.offsets[first + 1 : last + 2] - length + 1, block.stop
            )
            sizes = np.maximum(stops - starts, 0)
            yield arrays.concat_ranges(starts, sizes), np.arange(
                first, last + 1
            ).repeat(sizes)


def _assign_window_ids(
    text: np.ndarray, length: int, spill: SpillConfig
) -> tuple[np.ndarray, int]:
    """Return the window id at each position and the number of distinct ids. Identical windows share an id."""
    suffixes, lcps = suffix_array(text, 257, length, spill)
    window_ids = spill.zeros(len(text), suffixes.dtype)
    id_count = 0
    for block in spill.blocks(len(text)):
        ranks = id_count + np.cumsum(lcps[block] < length)
        window_ids[suffixes[block]], id_count = ranks - 1, int(ranks[-1])
    return window_ids, id_count


def _search_shard(
    batches: Iterable[pa.RecordBatch], length: int, spill: SpillConfig
) -> Iterator[pa.RecordBatch]:
    shard = _Shard(batches, spill)
    window_ids, id_count = _assign_window_ids(shard.text, length, spill)
    first_doc_by_window = spill.zeros(id_count, np.int64)
    first_doc_by_window[:] = MAX_ID
    for positions, passage_ids in shard.windows(length):
        np.minimum.at(
            first_doc_by_window, window_ids[positions], shard.earliest[passage_ids]
        )
    for positions, passage_ids in shard.windows(length):
        first_docs = first_doc_by_window.take(window_ids.take(positions))
        run_offsets = arrays.run_offsets(passage_ids, first_docs)
        is_duplicate = (
            first_docs[run_offsets[:-1]] < shard.latest[passage_ids[run_offsets[:-1]]]
        )
        first = run_offsets[:-1][is_duplicate]
        last = run_offsets[1:][is_duplicate] - 1
        passage_starts = shard.offsets[passage_ids[first]]
        yield pa.record_batch(
            {
                "digest": arrays.binary_array(
                    shard.digests[passage_ids[first]], np.arange(len(first) + 1)
                ),
                "low": positions[first] - passage_starts,
                "high": positions[last] + length - passage_starts,
                "holder": first_docs[first],
                "earliest": shard.earliest[passage_ids[first]],
            }
        )


def _find_first_occurrences(
    occurrences: DataFrame,
    length: int,
    shard_bytes: int,
    route_bytes: float,
    spill: SpillConfig,
) -> DataFrame:
    """Return (digest, low, high, holder) for passage spans whose windows all first occur in document ``holder``.

    ``occurrences`` has (digest, route, passage) plus the ``earliest`` and ``latest`` document of each occurrence. Each
    output span also includes the ``earliest`` document of its passage.
    """
    id_range_aggs = [
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    ]
    passages = materialize(
        occurrences.groupBy("digest", "route", "passage").agg(*id_range_aggs)
    )
    route_sizes = passages.groupBy("route").agg(
        F.sum(F.length("passage")).alias("size")
    )
    is_skewed = col("size") > route_bytes
    unskewed_bytes, skewed_count = route_sizes.agg(
        F.sum(when(~is_skewed, col("size"))), count_if(is_skewed)
    ).first()

    def search_shards(df: DataFrame) -> DataFrame:
        shards = df.repartition(
            math.ceil((unskewed_bytes or 1) / shard_bytes), "route"
        ).sortWithinPartitions("digest")
        schema = (
            "digest binary, low bigint, high bigint, holder bigint, earliest bigint"
        )
        return shards.mapInArrow(
            partial(_search_shard, length=length, spill=spill), schema
        )

    if not skewed_count:
        return search_shards(passages)
    # A phrase that appears in many different contexts skews its route, so repartition those windows individually.
    skewed_routes = broadcast_if_small(
        materialize(route_sizes.filter(is_skewed)), skewed_count
    )
    windows = (
        passages.join(skewed_routes, "route", "left_semi")
        .withColumn("at", explode(sequence(lit(0), F.length("passage") - length)))
        .selectExpr(
            "digest AS whole",
            "at",
            "earliest",
            "latest",
            f"substring(passage, at + 1, {length}) AS passage",
        )
        .selectExpr("*", "xxhash64(passage) AS route", _PASSAGE_DIGEST)
    )
    window_matches = _find_first_occurrences(
        windows, length, shard_bytes, math.inf, spill
    ).drop("earliest")
    window_sources = windows.select("digest", "whole", "at", "earliest")
    skewed_matches = salted_join(
        window_sources, window_matches, ["digest"], "inner", spread_by="whole"
    )
    return search_shards(passages.join(skewed_routes, "route", "left_anti")).union(
        skewed_matches.selectExpr(
            "whole", "at + low", "at + high", "holder", "earliest"
        )
    )


def _repeated_spans(passages: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the spans to remove. Occurrences after the earliest get one span, however many documents they match."""
    prior_spans = expr(
        "collect_list(if(holder < earliest, struct(low, high, holder), NULL)) AS borrowed"
    )
    spans_by_digest = (
        materialize(matches)
        .groupBy("digest")
        .agg(F.min("earliest").alias("earliest"), prior_spans)
    )
    full_span = "array(struct(0L AS low, `end` - start AS high, earliest AS holder))"
    return (
        salted_join(passages, spans_by_digest, ["digest"], "inner", spread_by="start")
        .selectExpr(
            "bundle",
            "start",
            "place",
            f"inline(if(earliest < place, {full_span}, borrowed))",
        )
        .filter("holder < place")
        .selectExpr("bundle", "start + low AS start", "start + high AS end")
    )


def _shared_spill_config(spark: SparkSession) -> SpillConfig:
    shared_url = urlsplit(shared_folder(spark).url())
    if shared_url.scheme != "file":
        raise ValueError(
            f"suffix sorting cannot map files on {shared_url.scheme}; pass Spill(folder) with a folder that every executor "
            "has mounted, or Spill(None) to keep shards in memory"
        )
    return SpillConfig(shared_url.path)


def remove_repeated_substrings(
    documents: DataFrame,
    length: int = 50,
    *,
    shard_bytes: int = 3 << 20,
    route_bytes: int | None = None,
    bundle_bytes: int = arrays.BLOCK_BYTES,
    spill: SpillConfig | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also occurs in a document with a smaller id.

    Returns every row with its deduplicated ``text``, the ``removed`` spans and the exact ``kept_bytes``. Matches are
    computed on the original input and never cross document boundaries. Repeats within a document or between rows with
    the same id are kept, and null ids sort last. Null, empty and short texts pass through unchanged.

    The remaining parameters do not affect the result. Each shard holds about ``shard_bytes`` of passages, and routes
    larger than ``route_bytes`` (default: ``shard_bytes``) are split. Shards spill to the session's shared folder and
    can be much larger than memory. If that folder is not a mounted path, ``spill`` must be provided.
    """
    if length < 1:
        raise ValueError("a repeated string needs at least one byte")
    spill = spill or _shared_spill_config(documents.sparkSession)
    bundles = Bundles(documents, bundle_bytes)
    anchor_spacing = (length - _anchor_bytes(length)) / 2 + 1
    anchor_counts = count_shared_hashes(
        bundles, lambda bundle: _Segments(bundle, length).marks, anchor_spacing
    )
    schema = "bundle bigint, start bigint, end bigint, place bigint, route bigint, passage binary"
    passages = bundles.meet(
        anchor_counts, partial(_extract_candidate_passages, length=length), schema
    ).selectExpr("*", _PASSAGE_DIGEST)
    passages = materialize(passages, {"compression": "zstd"})

    occurrences = passages.withColumns(
        {"earliest": col("place"), "latest": col("place")}
    )
    matches = _find_first_occurrences(
        occurrences, length, shard_bytes, route_bytes or shard_bytes, spill
    )
    return bundles.without(materialize(_repeated_spans(passages, matches)))
