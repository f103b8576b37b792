"""Quality filtering: per-document statistics, two fixed checks, and a decision list learned from labelled texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, expr, xxhash64

from quotelens.llm.arrays import Words, binary_array, parent_indices, segment_sums
from quotelens.llm.columns import (
    pack_rows,
    apply_text_kernel,
    unpack_rows,
    sanitize_text,
)
from quotelens.llm.decision_list import DecisionList, learn_decision_list

# The characters counted by each column.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}

COUNTS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_short_words",
    "n_doubled_words",
)

# Ratio features available to the rules, as (numerator, denominator) count columns.
RATIOS = {
    "mean_word_chars": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
}
FEATURES = ("n_words", *RATIOS)

_REPEAT_WINDOW = 3
_SHORT_WORD_BYTES = 3


def _in_repeated_windows(words: Words, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + _REPEAT_WINDOW <= words.offsets[text_indices + 1]
    )
    key_parts = [
        text_indices[starts],
        *(words.ids[starts + offset] for offset in range(_REPEAT_WINDOW)),
    ]
    windows = np.stack(key_parts, axis=1, dtype=np.int32)
    window_ids = (
        binary_array(windows, np.arange(len(starts) + 1) * len(key_parts))
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(text_indices), dtype=bool)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_covered


def _count(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    text_indices = parent_indices(words.offsets)
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    is_doubled = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sums(
            words.inside & (words.data & 0xC0 != 0x80), words.text_offsets
        ),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": segment_sums(
            _in_repeated_windows(words, text_indices), words.offsets
        ),
        "n_short_words": segment_sums(
            words.ends - words.starts <= _SHORT_WORD_BYTES, words.offsets
        ),
        "n_doubled_words": segment_sums(is_doubled, words.offsets),
    }
    byte_counts = np.bincount(
        256 * parent_indices(words.text_offsets) + words.data,
        minlength=256 * len(texts),
    )
    for name, chars in _CHARACTER_CLASSES.items():
        counts[name] = byte_counts.reshape(-1, 256)[:, list(chars.encode())].sum(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNTS], COUNTS
    )


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` and ``RATIOS`` columns without a shuffle. All are 0 for a null or empty text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts the words in trigrams that occur more than once in the text,
    including the first occurrence. A short word has at most three bytes, and a doubled word equals the previous word.
    """
    schema = f"struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>"
    with_counts = pack_rows(
        documents, apply_text_kernel(_count, schema, sanitize_text()).alias("counts")
    )
    ratios = [
        f"counts.{numerator} / greatest(counts.{denominator}, 1) AS {name}"
        for name, (numerator, denominator) in RATIOS.items()
    ]
    return unpack_rows(with_counts, "counts.*", *map(expr, ratios))


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = 50_000
) -> DecisionList:
    """Learn rejection rules from ``labels`` (doc_id, quality), where quality is 1 for good and 0 for bad.

    The rules are fitted on at most ``max_training_rows`` labelled documents, sampled by id hash. This also bounds the
    data broadcast and collected. Label rows with a null are ignored. Multiple labels for an id are resolved by majority
    vote, with ties counted as good. Unless both classes are present, the decision list is empty and rejects nothing.
    """
    sort_keys = [xxhash64(col("doc_id").cast("bigint")), "doc_id"]
    sample = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((avg(col("quality").cast("int")) >= 0.5).alias("good"))
        .orderBy(*sort_keys)
        .limit(max_training_rows)
    )
    examples = with_statistics(
        documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    )
    table = (
        examples.select("doc_id", "good", *FEATURES)
        .orderBy(*sort_keys, *FEATURES)
        .limit(max_training_rows)
        .toArrow()
    )
    features = {name: table[name].to_numpy().astype(float) for name in FEATURES}
    return learn_decision_list(features, table["good"].to_numpy().astype(bool))


def evaluate_quality(
    documents: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add text statistics and quality check results. Each row is evaluated on its own text only.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones. ``rule`` is the first
    learned rule that matches, and ``kept`` is true if neither the fixed checks nor the rules reject the text.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | too_repetitive
    return with_statistics(documents).withColumns(
        {
            "base_failed": base_failed,
            "rule": rules.deciding_rule(),
            "kept": ~base_failed & rules.verdict(),
        }
    )


def drop_low_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with only their original columns."""
    return unpack_rows(
        evaluate_quality(pack_rows(documents, col("text")), rules).filter("kept")
    )
