"""Test bottom-k sketches against exact shingle sets."""

import re

import pytest
import xxhash
from pyspark.sql.functions import col

from quotelens.llm.fingerprints import BottomK, from_hex, to_hex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan


def reference_hashes(text):
    words, hashes = split_words(text), set()
    for start in range(max(len(words) - 4, min(len(words), 1))):
        shingle_hash = 42
        for word in words[start : start + 5]:
            shingle_hash = xxhash.xxh64_intdigest(word, shingle_hash)
        hashes.add(shingle_hash >> 1)
    return hashes


def collect_estimates(spark, bottom_k, pairs):
    left, right = col("one"), col("other")
    sketches_df = spark.createDataFrame(pairs, "one string, other string").withColumns(
        {"one": bottom_k.sketch(left), "other": bottom_k.sketch(right)}
    )
    metrics = [
        bottom_k.resemblance(left, right),
        bottom_k.containment(left, right),
        bottom_k.distinct_shingles(left),
    ]
    return list(map(tuple, sketches_df.select(*metrics).collect()))


def test_sketch_keeps_smallest_hashes_for_any_chunk_size_without_python_udfs(spark):
    unchunked, chunked = (
        BottomK(k=16, part_shingles=size).sketch(col("text")) for size in (10**6, 7)
    )
    sketches_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).select(
        "text", unchunked, chunked, from_hex(to_hex(unchunked))
    )
    for text, *sketches in sketches_df.collect():
        assert sketches == [sorted(reference_hashes(text))[:16]] * 3
    assert not re.search(
        "EvalPython|InPandas|InArrow|Exchange", get_physical_plan(sketches_df)
    )


def test_merged_sketches_match_sketch_of_union(spark, as_if_large):
    rows = [
        *((n, generate_text(n % 50, 40), "hot") for n in range(200)),
        (1, generate_text(1, 6), None),
        (2, None, "void"),
    ]
    bottom_k = BottomK(k=16)
    sketches_df = documents(spark, rows).withColumn(
        "sketch", bottom_k.sketch(col("text"))
    )
    assert dict(bottom_k.merge_by(sketches_df, ["source"]).collect()) == {
        source: sorted(
            set().union(
                *(
                    reference_hashes(text)
                    for _, text, row_source in rows
                    if row_source == source
                )
            )
        )[:16]
        for source in ("hot", None, "void")
    }
    assert bottom_k.merge_by(sketches_df.limit(0), ["source"]).count() == 0


def test_estimates_are_exact_for_short_and_empty_texts(spark):
    pairs = [
        ("a b c d e f", "a b c d e f g h"),
        ("a b", "a\n b"),
        ("ab", "a b"),
        (None, ""),
        ("", "a"),
        ("a", None),
    ]
    expected = [(0.5, 1, 2), (1, 1, 1), (0, 0, 1), (1, 1, 0), (0, 1, 0), (0, 0, 1)]
    assert collect_estimates(spark, BottomK(), pairs) == expected


def test_estimates_for_long_texts_are_within_tolerance(spark):
    pairs = [
        (
            f"{generate_text(n, 3000)} {generate_text(n + 50, 1000)}",
            f"{generate_text(n, 3000)} {generate_text(n + 99, 4000)}",
        )
        for n in range(8)
    ]
    for (left, right), (resemblance, containment, count) in zip(
        pairs, collect_estimates(spark, BottomK(k=512), pairs)
    ):
        left = reference_hashes(left)
        right = reference_hashes(right)
        assert resemblance == pytest.approx(
            len(left & right) / len(left | right), abs=0.07
        )
        assert containment == pytest.approx(len(left & right) / len(left), abs=0.09)
        assert count == pytest.approx(len(left), rel=0.15)
