"""Document fingerprints as bottom-k sketches of shingle hashes (Broder, 1997), using only built-in Spark expressions.

A sketch is the ascending array of the k smallest distinct 63-bit hashes of a text's word shingles. A sketch with fewer
than k hashes is complete, so estimates for short texts are exact. Compare only sketches built with the same parameters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from quotelens.llm.columns import WORD_PATTERN
from quotelens.operators.ordering import top_n_per_group

_HASH_RANGE = 2.0**63
_HEX_DIGITS = 16


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a higher-order function."""
    return transform(array(value), func)[0]


@dataclass(frozen=True)
class BottomK:
    """Builds, merges and compares sketches. The standard error of an estimate is about ``1 / sqrt(k)`` or less.

    Attributes:
        part_shingles: The number of shingles per chunk. Long texts are sketched in chunks and merged incrementally
            to limit how many hashes are sorted at once. Does not affect the resulting sketch.
    """

    k: int = 128
    shingle_words: int = 5
    part_shingles: int = 4096

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1 or self.part_shingles < 1:
            raise ValueError(
                "a sketch needs at least two hashes, and a shingle and a part at least one item"
            )

    def sketch(self, text: Column) -> Column:
        """Build a text's sketch. A text shorter than a shingle counts as one; null or no words gives an empty sketch."""
        empty = array().cast("array<bigint>")

        def sketch_words(words: Column) -> Column:
            num_shingles = greatest(size(words) - self.shingle_words + 1, lit(1))

            def hash_shingle(position: Column) -> Column:
                return shiftrightunsigned(
                    xxhash64(F.slice(words, position, self.shingle_words)), 1
                )

            def merge_chunk(sketch: Column, start: Column) -> Column:
                positions = sequence(
                    start, least(start + self.part_shingles - 1, num_shingles)
                )
                return self.merge(sketch, transform(positions, hash_shingle))

            chunk_starts = sequence(lit(1), num_shingles, lit(self.part_shingles))
            return when(
                size(words) > 0, aggregate(chunk_starts, empty, merge_chunk)
            ).otherwise(empty)

        return _evaluate_once(
            regexp_extract_all(text, lit(WORD_PATTERN), 0), sketch_words
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Return the sketch of the union of two shingle sets."""
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge_by(
        self, df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge the sketches in each group, such as a source or a book's pages.

        Null keys are grouped together, and null sketches are treated as empty. Each task emits at most k hashes per
        group, so groups can be arbitrarily large.
        """
        hashes = df.select(
            struct(*keys).alias("group"), explode_outer(sketch_col).alias("hash")
        ).distinct()
        bottom_k = top_n_per_group(hashes, ["group"], [asc_nulls_last("hash")], self.k)
        merged = bottom_k.groupBy("group").agg(
            sort_array(collect_list("hash")).alias("hashes")
        )
        return merged.select("group.*", col("hashes").alias(sketch_col))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both sketches are empty."""

        def estimate_jaccard(union: Column) -> Column:
            intersection = array_intersect(array_intersect(left, right), union)
            return when(size(union) == 0, 1.0).otherwise(
                size(intersection) / size(union)
            )

        return _evaluate_once(self.merge(left, right), estimate_jaccard)

    def containment(self, inner: Column, outer: Column) -> Column:
        """Estimate the fraction of the inner text's shingles that also occur in the outer text.

        Returns 1 if the inner sketch is empty, and null if the outer text is so much longer that every inner hash
        falls outside the range its sketch covers.
        """
        comparable = F.filter(
            inner, lambda h: (size(outer) < self.k) | (h <= get(outer, self.k - 1))
        )
        fraction = try_divide(size(array_intersect(inner, outer)), size(comparable))
        return when(size(inner) == 0, 1.0).otherwise(fraction)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash (Beyer et al., 2007)."""
        estimate = (self.k - 1) * _HASH_RANGE / get(sketch, self.k - 1)
        return coalesce(estimate, size(sketch).cast("double"))


def to_hex(sketch: Column) -> Column:
    """Serialize a sketch as a string with 16 lowercase hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda h: lpad(F.hex(h), _HEX_DIGITS, "0")), "")
    )


def from_hex(fingerprint: Column) -> Column:
    """Parse a sketch serialized by ``to_hex``."""
    hashes = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hashes, lambda digits: conv(digits, 16, 10).cast("bigint"))
