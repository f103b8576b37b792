"""The two kinds of corpus scan used for collocation mining.

``count_pairs`` counts all words and pairs by 64-bit hash, which is cheap and only guides the search. ``visit`` counts
candidate phrases, their subphrases and their neighbours (one-word extensions) by exact text, and produces every reported
count. Tasks pre-aggregate their blocks before the shuffle, so even the most frequent word is sent once per task.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr

from quotelens.llm import arrays

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + PHRASE_DELIMITERS).encode(),
    (string.ascii_lowercase + "\n" * len(PHRASE_DELIMITERS)).encode(),
)
_BLOCK_BYTES = 2 << 20

# The Bloom filter has about one 8-byte cell per phrase, with the cell count clamped to these powers of two.
_MIN_CELL_BITS = 16
_MAX_CELL_BITS = 21

# SQL equivalent of the hashes that ``_WordBlock`` computes for the words of a phrase.
_WORD_HASHES_SQL = "transform(split(phrase, ' '), word -> (xxhash64(word) | 1) ^ shiftleft(xxhash64(lang), 1))"
_SPARK_HASH_SEED = 42


def _hash_texts(texts: pa.Array) -> np.ndarray:
    values = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, itertools.repeat(_SPARK_HASH_SEED)),
        np.uint64,
    )


def _extend_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the keys of the phrases extended by one word. The key of a single word is its hash."""
    return arrays.chain_hashes(keys, words)


def _neighbour_request_keys(keys: np.ndarray) -> np.ndarray:
    """Return marker keys that request the phrases' neighbours. Zero is a safe sentinel, as no word hashes to it."""
    return arrays.chain_hashes(keys, 0)


def _count_by_columns(**columns: np.ndarray) -> pa.Table:
    return (
        pa.table(columns)
        .group_by(list(columns), use_threads=False)
        .aggregate([([], "count_all")])
    )


class _WordBlock:
    """A block of texts split into words. Word hashes are language-specific and odd; language hashes are even."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        data, offsets = arrays.flat_bytes(batch["text"])
        words = arrays.Words(
            arrays.binary_array(
                np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
                offsets,
            )
        )
        langs = batch["lang"].dictionary_encode()
        self._names = langs.dictionary
        self._language_hashes = _hash_texts(langs.dictionary) << 1
        self._vocabulary = words.vocabulary.cast(pa.string())
        self._word_hashes = _hash_texts(words.vocabulary) | 1
        self._ids = words.ids
        self._langs = np.repeat(langs.indices.to_numpy(), np.diff(words.offsets))
        self.languages = self._language_hashes[self._langs]
        self.hashes = self._word_hashes[self._ids] ^ self.languages
        # Whether each word is in the same delimited segment as the previous one, plus an end-of-block entry.
        self.continues = np.ones(len(self._ids) + 1, dtype=bool)
        self.continues[words.line_offsets()] = False

    def spelled(self, starts: np.ndarray, size: int) -> pa.RecordBatch:
        """Return (lang, phrase, count) for the distinct phrases of ``size`` words beginning at ``starts``."""
        grouped = _count_by_columns(
            lang=self._langs[starts],
            **{f"word{offset}": self._ids[starts + offset] for offset in range(size)},
        )
        langs, *id_columns = (
            grouped[name].to_numpy()
            for name in grouped.column_names
            if name != "count_all"
        )
        texts = [self._vocabulary.take(word_ids) for word_ids in id_columns] or [
            pa.repeat("", len(langs))
        ]
        phrases = pc.binary_join_element_wise(*texts, " ")
        counts = grouped["count_all"].to_numpy()
        return pa.record_batch(
            {"lang": self._names.take(langs), "phrase": phrases, "count": counts}
        )

    def pairs(self, starts: np.ndarray) -> np.ndarray:
        """Return the keys of the word pairs beginning at ``starts``."""
        return _extend_keys(self.hashes[starts], self.hashes[starts + 1])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_WordBlock]:
    return (
        _WordBlock(batch[row_slice])
        for batch in batches
        for row_slice in arrays.iter_text_slices(batch["text"], _BLOCK_BYTES)
    )


def _hashed_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        hashes = block.hashes.view(np.int64)
        pair_ends = np.flatnonzero(block.continues)
        for parents, words in (
            (block.languages.view(np.int64), hashes),
            (hashes[pair_ends - 1], hashes[pair_ends]),
        ):
            yield from _count_by_columns(parent=parents, word=words).rename_columns(
                {"count_all": "count"}
            ).to_batches()


def count_pairs(corpus: DataFrame, min_count: int) -> DataFrame:
    """Return (parent, word, count) for the frequent words and word pairs in a (lang, text) corpus.

    For a pair, ``parent`` is the hash of its first word, which is odd. For a single word, it is the language hash.
    """
    grouped = corpus.mapInArrow(
        _hashed_counts, "parent bigint, word bigint, count bigint"
    ).groupBy("parent", "word")
    return grouped.agg(F.sum("count").alias("count")).filter(col("count") >= min_count)


def _cell_masks(keys: np.ndarray) -> np.ndarray:
    one = np.uint64(1)
    return one << (keys >> 1 & 63) | one << (keys >> 7 & 63) | one << (keys >> 13 & 63)


def _build_bloom_cells(
    batches: Iterable[pa.RecordBatch], cell_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, offsets = arrays.flat_values(batch["words"])
        words, continues = words.view(np.uint64), np.ones(len(words) + 1, dtype=bool)
        continues[offsets] = False
        keys, starts = words, np.arange(len(words))
        for size in range(1, np.diff(offsets).max() + 1):
            can_extend = continues[starts + size]
            keys_to_add = np.concatenate(
                [keys, _neighbour_request_keys(keys[~continues[starts] & ~can_extend])]
            )
            cells = keys_to_add >> 64 - cell_bits
            yield pa.record_batch(
                {
                    "cell": cells.view(np.int64),
                    "mask": _cell_masks(keys_to_add).view(np.int64),
                }
            )
            starts = starts[can_extend]
            keys = _extend_keys(keys[can_extend], words[starts + size])


@dataclass(frozen=True)
class PhraseBloomFilter:
    """A Bloom filter of phrase keys. Its size is capped; false positives only cause extra phrases to be counted."""

    cells: np.ndarray
    cell_bits: int

    @classmethod
    def of(cls, phrases: DataFrame) -> PhraseBloomFilter:
        """Build a filter of the materialized phrases, all n-grams of their ``words``, and their neighbour requests."""
        cell_bits = min(
            max(phrases.count().bit_length() - 1, _MIN_CELL_BITS), _MAX_CELL_BITS
        )
        masks = phrases.select("words").mapInArrow(
            partial(_build_bloom_cells, cell_bits=cell_bits), "cell long, mask long"
        )
        merged_masks = masks.groupBy("cell").agg(bit_or("mask").alias("mask")).toArrow()
        cells = np.zeros(1 << cell_bits, np.uint64)
        cells[merged_masks["cell"].to_numpy()] = (
            merged_masks["mask"].to_numpy().view(np.uint64)
        )
        return cls(cells, cell_bits)

    def held(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that the filter might contain."""
        masks = _cell_masks(keys)
        return np.flatnonzero(
            self.cells.take((keys >> 64 - self.cell_bits).view(np.int64)) & masks
            == masks
        )


def _count_candidate_phrases(
    batches: Iterable[pa.RecordBatch],
    sieve: PhraseBloomFilter,
    pairs: PhraseBloomFilter,
    max_words: int,
) -> Iterator[pa.RecordBatch]:
    # Filtering depends only on a phrase's words, so either all of its occurrences are counted or none are.
    for block in _blocks(batches):
        starts = np.arange(len(block.hashes))
        keys = block.hashes
        neighbours = np.arange(0)
        yield block.spelled(starts, 0)
        for size in range(1, max_words + 1):
            matches = sieve.held(keys)
            starts, keys = starts[matches], keys[matches]
            yield block.spelled(
                np.union1d(starts, neighbours) if len(neighbours) else starts, size
            )
            if 1 < size < max_words:
                to_extend = starts[sieve.held(_neighbour_request_keys(keys))]
                right = to_extend[block.continues[to_extend + size]]
                left = to_extend[block.continues[to_extend]] - 1
                right = right[pairs.held(block.pairs(right + size - 1))]
                left = left[pairs.held(block.pairs(left))]
                neighbours = np.concatenate([right, left])
            can_extend = block.continues[starts + size]
            starts = starts[can_extend]
            keys = _extend_keys(keys[can_extend], block.hashes[starts + size])


def visit(
    corpus: DataFrame,
    phrases: DataFrame,
    frequent_pairs: PhraseBloomFilter,
    max_words: int,
    min_count: int,
) -> DataFrame:
    """Return (lang, phrase, words, count) for the materialized ``phrases``, identified by the hashes in ``words``.

    The result also includes their subphrases and their frequent one-word extensions at either end, up to ``max_words``.
    The pair at the extended end must be in ``frequent_pairs``. Bloom filter false positives may add other phrases. The
    empty phrase holds the total word count for its language.
    """
    kernel = partial(
        _count_candidate_phrases,
        sieve=PhraseBloomFilter.of(phrases),
        pairs=frequent_pairs,
        max_words=max_words,
    )
    partial_counts = corpus.mapInArrow(
        kernel, "lang string, phrase string, count bigint"
    )
    total_counts = partial_counts.groupBy("lang", "phrase").agg(
        F.sum("count").alias("count")
    )
    return total_counts.filter(col("count") >= min_count).withColumn(
        "words", expr(_WORD_HASHES_SQL)
    )
