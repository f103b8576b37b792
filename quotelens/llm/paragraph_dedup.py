"""Exact and near-duplicate paragraph removal using MinHash LSH.

A *paragraph* is a single line. Exact duplicates are collapsed first. The distinct paragraphs are then joined on their
MinHash bands, verified exactly and clustered, and the first occurrence in each cluster is kept. Line-level matching
misses passages embedded in a line or split across short lines; ``passages`` finds those using sliding-window bands.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, struct

from quotelens.llm import arrays
from quotelens.llm.bundles import Bundle, Bundles
from quotelens.llm.minhash import SimilarityConfig, cluster_near_duplicates
from quotelens.llm.passages import PassageSearch, BundleWords, find_duplicate_passages
from quotelens.operators.joins import salted_join
from quotelens.session import materialize

_PARAGRAPH_SCHEMA = "bundle bigint, start bigint, end bigint, place bigint, text_hash bigint, digest binary, bands array<bigint>"


def _fingerprint_paragraphs(
    bundle: Bundle, min_words: int, likeness: SimilarityConfig
) -> pa.Table:
    bundle_words = BundleWords(bundle)
    line_offsets = bundle_words.words.line_offsets()
    is_long_enough = np.diff(line_offsets) >= min_words
    word_starts = line_offsets[:-1][is_long_enough]
    word_ends = line_offsets[1:][is_long_enough]
    byte_starts = bundle_words.words.starts[word_starts]
    byte_ends = bundle_words.words.ends[word_ends - 1]
    digests = [
        xxhash.xxh3_128_digest(text.lower())
        for text in bundle.excerpts(byte_starts, byte_ends)
    ]
    bands = likeness.bands(bundle_words.hashes, word_starts, word_ends)
    return pa.table(
        {
            **bundle.addresses(byte_starts, byte_ends),
            "text_hash": bundle.text_hashes()[bundle.rows_at(byte_starts)],
            "digest": pa.array(digests, pa.binary()),
            "bands": arrays.list_array(
                bands.ravel(), np.arange(len(bands) + 1) * bands.shape[1]
            ),
        }
    )


def _find_duplicate_paragraphs(
    bundles: Bundles, min_words: int, likeness: SimilarityConfig, slice_rows: int
) -> DataFrame:
    """Return (bundle, start, end) for every paragraph except the first in each cluster."""
    fingerprint = partial(
        _fingerprint_paragraphs, min_words=min_words, likeness=likeness
    )
    paragraphs = materialize(bundles.each(fingerprint, _PARAGRAPH_SCHEMA))
    first = F.min(struct("place", "text_hash", "bundle", "start", "end")).alias("first")
    distinct = paragraphs.groupBy("digest").agg(
        first, F.first("bands").alias("bands"), count("*").alias("copies")
    )
    distinct = materialize(distinct.withColumn("node", monotonically_increasing_id()))
    labels = cluster_near_duplicates(
        bundles, distinct.select("node", "first.*", "bands"), likeness, slice_rows
    )
    duplicates = materialize(
        distinct.join(labels, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("digest", "first", "coalesce(component, node) AS component")
    )
    canonical = duplicates.groupBy("component").agg(F.min("first").alias("kept"))
    canonical = salted_join(
        duplicates, canonical, ["component"], "inner", spread_by="digest"
    ).select("digest", "kept")
    with_canonical = salted_join(
        paragraphs, canonical, ["digest"], "inner", spread_by="start"
    )
    return with_canonical.filter("bundle <> kept.bundle OR start <> kept.start").select(
        "bundle", "start", "end"
    )


def _merge_duplicate_spans(bundle: Bundle, spans: pa.Table) -> pa.Table:
    """Merge overlapping and adjacent duplicate spans into the byte ranges to remove.

    A range includes its trailing whitespace if it starts a line, and its leading whitespace otherwise, so the
    neighbouring lines and words stay separated after removal.
    """
    words = arrays.Words(bundle.texts)
    word_starts, word_ends = (
        np.searchsorted(words.starts, np.sort(spans[col].to_numpy()))
        for col in ("start", "end")
    )
    is_boundary = np.ones(len(word_starts) + 1, dtype=bool)
    is_boundary[1:-1] = (
        word_starts[1:] + np.isin(word_starts[1:], words.offsets) > word_ends[:-1]
    )
    word_starts = word_starts[is_boundary[:-1]]
    word_ends = word_ends[is_boundary[1:]]

    starts_line = np.isin(word_starts, words.line_offsets())
    next_word_offsets = np.append(words.starts, len(words.data))[word_ends]
    whitespace_ends = np.minimum(
        next_word_offsets, bundle.offsets[bundle.rows_at(words.starts[word_starts]) + 1]
    )
    byte_starts = np.where(
        starts_line, words.starts[word_starts], words.ends[word_starts - 1]
    )
    return pa.table(
        {
            "start": byte_starts,
            "end": np.where(starts_line, whitespace_ends, words.ends[word_ends - 1]),
        }
    )


def remove_repeated_paragraphs(
    documents: DataFrame,
    min_words: int = 50,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    slice_rows: int = 1024,
    bundle_bytes: int = arrays.BLOCK_BYTES,
) -> DataFrame:
    """Remove every paragraph of at least ``min_words`` words that shares a similarity cluster with an earlier one.

    Returns every row with its deduplicated ``text``, the ``removed`` byte spans and the ``kept_bytes``. Each cluster
    keeps the paragraph with the smallest doc_id and position, so later duplicates in the same document are removed too.
    Null ids sort last. Rows with the same id are ordered by text hash, and exactly one of a set of duplicate rows keeps
    its paragraphs. Null, empty and short texts are unchanged. The keyword-only parameters do not affect the result.

    Passages of ``min_words`` words that exactly or nearly match one in an earlier row are also removed, regardless of
    line boundaries, so no sequence of that many words remains in two rows.
    """
    if min_words < max(likeness.shingle_words, 2):
        raise ValueError(
            "a paragraph needs at least two words, and enough for one shingle"
        )
    bundles = Bundles(documents, bundle_bytes)
    passage_spans = find_duplicate_passages(bundles, PassageSearch(min_words, likeness))
    return bundles.without(
        passage_spans.union(
            _find_duplicate_paragraphs(bundles, min_words, likeness, slice_rows)
        ),
        _merge_duplicate_spans,
    )
