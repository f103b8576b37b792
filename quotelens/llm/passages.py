"""Detection of duplicate passages that are embedded in a line or split across short lines.

Each sliding *window*, about half the minimum passage length, gets a single-row MinHash band: the minimum hash of its
long shingles. A near-duplicate with one edit still has an intact window, so a collision is guaranteed. Adjacent windows
usually share a band, which is emitted once as an *anchor*. Anchors depend only on their own text, so additional copies
do not change existing matches.

Each collision is verified against the first row containing the anchor. That row's surrounding words are sent to the
later rows as *pages*, and the match is extended and verified there. A heavily duplicated passage is thus read only once.

The first row with an anchor may overlap too little to qualify, masking the true source. As a fallback, any remaining
minimum-length word sequence whose anchors all occur in earlier rows is checked for exact matches among such sequences.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, sort_array, struct

from quotelens.llm import arrays
from quotelens.llm.alignment import MAX_EDIT_WORDS, find_similar_passages
from quotelens.llm.bundles import Bundle, Bundles
from quotelens.llm.minhash import SimilarityConfig
from quotelens.operators.joins import salted_join
from quotelens.session import materialize

_PAGE_WORDS = 128

# Long duplicates are aligned in chunks of this many words to bound the work per chunk.
_PIECE_WORDS = 1024

# Number of context words on each side of an anchor. The anchor stores two hash bits per word.
_CONTEXT_WORDS = 15

# Rows are ordered by id, then text hash, then storage position.
_ROW_ORDER_COLUMNS = ("place", "text_hash", "bundle", "row")
_ROW_SCHEMA = "place bigint, text_hash bigint, bundle bigint, row bigint"

# Sentinel that separates the words of consecutive rows.
_ROW_END = b""


class BundleWords:
    """A bundle's words, ASCII-lowercased. A word's *slot* is its index counting both words and row separators."""

    def __init__(self, bundle: Bundle) -> None:
        self.bundle = bundle
        self.words = arrays.Words(bundle.texts)
        self._lowered = list(
            map(bytes.lower, self.words.vocabulary.to_numpy(zero_copy_only=False))
        )
        self.rows = arrays.parent_indices(self.words.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self._lowered), np.uint64)[
            self.words.ids
        ]

    @cached_property
    def by_slot(self) -> list[bytes]:
        """The words indexed by slot, with ``_ROW_END`` after each row."""
        ids = np.insert(self.words.ids, self.words.offsets[1:], len(self._lowered))
        return np.array([*self._lowered, _ROW_END], dtype=object)[ids].tolist()

    def runs(self, size: int) -> np.ndarray:
        """Return the start index of every sequence of ``size`` words that fits within one row."""
        return np.flatnonzero(
            np.arange(len(self.rows)) + size <= self.words.offsets[self.rows + 1]
        )

    def ages(self, word_indices: np.ndarray) -> dict[str, np.ndarray]:
        """Return the ``_ROW_ORDER_COLUMNS`` values for the rows containing the given words."""
        rows = self.rows[word_indices]
        bundle = self.bundle
        bundle_ids = np.full(len(rows), bundle.number)
        return dict(
            zip(
                _ROW_ORDER_COLUMNS,
                (bundle.places[rows], bundle.text_hashes()[rows], bundle_ids, rows),
            )
        )


def _get_context_words(
    read_words: Callable[[int, int], list[bytes]],
    first_slot: int,
    last_slot: int,
    margin: int,
) -> tuple[int, list]:
    """Return (start slot, words) for a slot range extended by ``margin`` and clipped to its row."""
    start = max(first_slot - margin, 0)
    words = [_ROW_END, *read_words(start, last_slot + margin), _ROW_END]
    offset = first_slot - start + 1 - words[first_slot - start :: -1].index(_ROW_END)
    return start + offset - 1, words[offset : words.index(_ROW_END, offset)]


def _read_pages(bundle: Bundle, requests: pa.Table) -> pa.Table:
    words = BundleWords(bundle).by_slot if len(requests) else []
    texts = [
        b" ".join(words[page * _PAGE_WORDS : (page + 1) * _PAGE_WORDS])
        for page in requests["page"].to_pylist()
    ]
    return pa.table(
        {
            "source": requests["bundle"],
            "page": requests["page"],
            "words": pa.array(texts, pa.binary()),
        }
    )


def _context(hashes: np.ndarray, starts: np.ndarray, step: int) -> np.ndarray:
    bits = (
        hashes.take(starts + step * offset, mode="clip") >> 62 << 2 * offset
        for offset in range(_CONTEXT_WORDS)
    )
    return sum(bits).astype(np.int32)


def _context_match_length_sql(side: str) -> str:
    """Build SQL for an upper bound on how many words on one side of an anchor match its first occurrence's context."""
    diff_bits = f"({side} ^ first.{side} | {1 << 2 * _CONTEXT_WORDS})"
    return f"bit_count(({diff_bits} & -{diff_bits}) - 1) DIV 2"


def _filter_later_occurrences(
    df: DataFrame, key: str, *extra_columns: str
) -> DataFrame:
    """Join the materialized ``df`` to each key's ``first`` occurrence and keep the records from later corpus rows."""
    first_occurrences = df.groupBy(key).agg(
        F.min(struct(*_ROW_ORDER_COLUMNS, "slot", *extra_columns)).alias("first")
    )
    joined = salted_join(df, first_occurrences, [key], "inner", spread_by="slot")
    return joined.filter("bundle <> first.bundle OR row <> first.row")


@dataclass(frozen=True)
class PassageSearch:
    """Executor-side logic for finding passages of at least ``min_words`` words similar to one in an earlier row."""

    min_words: int
    likeness: SimilarityConfig

    @property
    def window(self) -> int:
        """The window size, in words."""
        return max(self.min_words // 2 - 1, 1)

    @property
    def shingle(self) -> int:
        """The size of a long shingle, in words."""
        return min(2 * self.likeness.shingle_words, self.window)

    @property
    def margin(self) -> int:
        """The number of words to search past the anchors: the rest of their window, one edit and an unanchored window."""
        return 2 * self.window + MAX_EDIT_WORDS

    def _anchors(self, bundle_words: BundleWords) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each word position, the long-shingle hash and the anchor index of the window starting there.

        Adjacent windows with the same minimum hash share the first window's anchor, so a run of one repeated word
        produces a single anchor.
        """
        hashes = arrays.mix64(
            arrays.rolling_reduce(
                bundle_words.hashes, self.shingle, arrays.chain_hashes
            )
        )
        packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        min_indices = (
            arrays.rolling_reduce(packed, self.window - self.shingle + 1, np.minimum)
            .astype(np.uint32)
            .astype(np.int64)
        )
        run_offsets = arrays.run_offsets(
            hashes[min_indices], bundle_words.rows[: len(min_indices)]
        )
        return hashes.view(np.int64), np.repeat(
            min_indices[run_offsets[:-1]], np.diff(run_offsets)
        )

    def report(self, bundle: Bundle) -> pa.Table:
        """Return a bundle's anchors with their positions and context fingerprints."""
        bundle_words = BundleWords(bundle)
        hashes, anchor_indices = self._anchors(bundle_words)
        window_anchors = anchor_indices[bundle_words.runs(self.window)]
        starts = window_anchors[arrays.run_offsets(window_anchors)[:-1]]
        columns = {
            **bundle_words.ages(starts),
            "slot": starts + bundle_words.rows[starts],
            "anchor": hashes[starts],
        }
        before = _context(bundle_words.hashes, starts - 1, -1)
        after = _context(bundle_words.hashes, starts + self.shingle, 1)
        return pa.table({**columns, "before": before, "after": after})

    def _copied(self, bundle_words: BundleWords, candidates: pa.Table) -> np.ndarray:
        """Return a mask of the words that belong to a verified duplicate passage."""
        sources, page_ids, texts = (
            candidates.select(["source", "page", "words"])
            .drop_null()
            .to_pydict()
            .values()
        )
        pages = dict(zip(zip(sources, page_ids), texts))
        is_duplicate = np.zeros(len(bundle_words.by_slot), dtype=bool)
        collisions = zip(
            *candidates.select(["slots", "source", "shift"])
            .drop_null()
            .to_pydict()
            .values()
        )
        for slots, source, shift in sorted(
            collisions, key=lambda collision: -len(collision[0])
        ):

            def read_source_words(start: int, stop: int) -> list[bytes]:
                page_texts = (
                    pages[source, page]
                    for page in range(start // _PAGE_WORDS, stop // _PAGE_WORDS + 1)
                )
                return b" ".join(page_texts).split(b" ")[start % _PAGE_WORDS :][
                    : stop - start
                ]

            target_start, target_words = _get_context_words(
                lambda start, stop: bundle_words.by_slot[start:stop],
                slots[0],
                slots[-1],
                self.margin,
            )
            if not (
                target_mask := is_duplicate[
                    target_start : target_start + len(target_words)
                ]
            ).all():
                source_start, source_words = _get_context_words(
                    read_source_words, slots[0] + shift, slots[-1] + shift, self.margin
                )
                seeds = (slot - target_start for slot in slots)
                for passage in find_similar_passages(
                    target_words,
                    source_words,
                    seeds,
                    target_start + shift - source_start,
                    self.min_words,
                    self.likeness,
                ):
                    target_mask[passage] = True
        return is_duplicate[np.arange(len(bundle_words.rows)) + bundle_words.rows]

    def _doubtful(
        self, bundle_words: BundleWords, candidates: pa.Table, is_duplicate: np.ndarray
    ) -> np.ndarray:
        """Return the start indices of sequences not fully marked as duplicates whose anchors all occur in earlier rows."""
        seen_earlier = np.zeros(len(bundle_words.by_slot), dtype=bool)
        seen_earlier[candidates["slots"].combine_chunks().flatten().to_numpy()] = True
        anchor_indices = self._anchors(bundle_words)[1]
        starts = bundle_words.runs(self.min_words)
        windows_per_sequence = self.min_words - self.window + 1
        all_seen = arrays.rolling_reduce(
            seen_earlier[anchor_indices + bundle_words.rows[anchor_indices]],
            windows_per_sequence,
            np.logical_and,
        )
        return starts[
            all_seen[starts]
            & ~arrays.rolling_reduce(is_duplicate, self.min_words, np.logical_and)[
                starts
            ]
        ]

    def settle(self, bundle: Bundle, candidates: pa.Table) -> pa.Table:
        """Return a bundle's verified duplicate spans, plus its unresolved spans with digests for exact matching."""
        bundle_words = BundleWords(bundle)
        is_duplicate = self._copied(bundle_words, candidates)
        bounds = arrays.run_offsets(is_duplicate, bundle_words.rows)
        unresolved = self._doubtful(bundle_words, candidates, is_duplicate)
        is_verified = is_duplicate[bounds[:-1]]
        word_starts = np.append(bounds[:-1][is_verified], unresolved)
        word_ends = np.append(bounds[1:][is_verified], unresolved + self.min_words)
        sequences = (
            bundle_words.by_slot[slot : slot + self.min_words]
            for slot in (unresolved + bundle_words.rows[unresolved]).tolist()
        )
        digests = [None] * is_verified.sum() + [
            xxhash.xxh3_128_digest(b" ".join(sequence)) for sequence in sequences
        ]
        spans = {
            "slot": word_starts,
            "start": bundle_words.words.starts[word_starts],
            "end": bundle_words.words.ends[word_ends - 1],
        }
        return pa.table(
            {
                **bundle_words.ages(word_starts),
                **spans,
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _find_anchor_collisions(bundles: Bundles, search: PassageSearch) -> DataFrame:
    """For each chunk of a row, collect the ``slots`` of anchors that occur in an earlier row at the same ``shift``.

    ``source`` is the earlier row's bundle, or null if the anchors' context rules out a shared window.
    """
    # Compute anchors twice instead of materializing them: most are unique, and for those only the hash is needed.
    hashes = bundles.each(
        lambda bundle: search.report(bundle).select(["anchor"]), "anchor bigint"
    )
    duplicates = materialize(
        hashes.groupBy("anchor")
        .agg(count("*").alias("key_rows"))
        .filter("key_rows > 1")
    )
    anchors = bundles.each(
        search.report,
        f"{_ROW_SCHEMA}, slot bigint, anchor bigint, before int, after int",
    )
    lookup = duplicates.hint("shuffle_hash")
    shared_anchors = salted_join(
        anchors,
        lookup,
        ["anchor"],
        "left_semi",
        spread_by="slot",
        counted_on=duplicates,
    )

    later_occurrences = _filter_later_occurrences(
        materialize(shared_anchors), "anchor", "before", "after"
    )
    source = expr("struct(first.bundle, first.row) AS source")
    shift = expr("first.slot - slot AS shift")
    chunks = later_occurrences.groupBy(
        "bundle", "row", expr(f"slot DIV {_PIECE_WORDS}"), source, shift
    )
    match_length = expr(
        f"max({_context_match_length_sql('before')} + {_context_match_length_sql('after')}) AS reach"
    )
    collisions = chunks.agg(
        sort_array(collect_list("slot")).alias("slots"), match_length
    )
    source_sql = f"if(reach >= {min(search.window - search.shingle, _CONTEXT_WORDS)}, source.bundle, NULL) AS source"
    return materialize(collisions.selectExpr("bundle", source_sql, "shift", "slots"))


def find_duplicate_passages(bundles: Bundles, search: PassageSearch) -> DataFrame:
    """Return (bundle, start, end) for each duplicate passage. Spans may overlap."""
    collisions = _find_anchor_collisions(bundles, search)
    low = f"greatest(slots[0] + shift - {search.margin}, 0)"
    high = f"array_max(slots) + shift + {search.margin}"
    page_sql = f"explode(sequence({low} DIV {_PAGE_WORDS}, ({high}) DIV {_PAGE_WORDS})) AS page"
    requests = (
        collisions.dropna(subset="source")
        .selectExpr("bundle", "source", page_sql)
        .distinct()
    )
    pages_to_read = requests.selectExpr("source AS bundle", "page").distinct()
    pages = bundles.meet(
        pages_to_read, _read_pages, "source bigint, page bigint, words binary"
    )
    fetched_pages = salted_join(
        requests, pages.hint("merge"), ["source", "page"], "inner", spread_by="bundle"
    )

    schema = f"{_ROW_SCHEMA}, slot bigint, start bigint, end bigint, digest binary"
    spans = materialize(
        bundles.meet(
            collisions.unionByName(fetched_pages, allowMissingColumns=True),
            search.settle,
            schema,
        )
    )
    exact_matches = _filter_later_occurrences(
        spans.filter("digest IS NOT NULL"), "digest"
    )
    return (
        spans.filter("digest IS NULL")
        .select("bundle", "start", "end")
        .union(exact_matches["bundle", "start", "end"])
    )
