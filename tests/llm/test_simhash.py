"""Test SimHash and its bit-sliced search against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from quotelens.llm.bit_slices import find_pairs_within_radius
from quotelens.llm.simhash import (
    drop_near_duplicates,
    hamming_buckets,
    hamming_components,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    id_order,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values

ROWS = [
    *EDGE_CASE_ROWS,
    (10, "two words"),
    *(
        (100 + n, edited(generate_text(1, 600), *range(0, 10 * n, 10)))
        for n in range(25)
    ),
    *((200 + n, generate_text(2, 30)) for n in range(40)),
]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], dtype=np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_groups(fingerprints, radius=3):
    groups = []
    for fingerprint in set(fingerprints):
        neighbors = [
            group
            for group in groups
            if any(
                ((fingerprint ^ other) % 2**64).bit_count() <= radius for other in group
            )
        ]
        groups = [group for group in groups if group not in neighbors] + [
            frozenset({fingerprint}.union(*neighbors))
        ]
    return set(groups)


def generate_clustered_fingerprints(seed, count, centres=4, flippable_bits=range(64)):
    rng = random.Random(seed)
    centroids = [rng.getrandbits(64) for _ in range(centres)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(7)))
        for _ in range(count)
    )
    return [rng.choice(centroids) ^ mask for mask in flip_masks]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 31])
def test_bit_sliced_search_matches_brute_force_within_each_bucket(radius):
    fingerprints = generate_clustered_fingerprints(radius, 500)
    offsets = [0, 1, 64, 65, 128, 131, 420, 500]
    actual = find_pairs_within_radius(
        np.array(fingerprints, dtype=np.uint64), np.array(offsets), radius
    )
    pairs = (
        pair
        for bounds in itertools.pairwise(offsets)
        for pair in itertools.combinations(range(*bounds), 2)
    )
    expected = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    assert (
        sorted(pair for left, right in actual for pair in zip(left, right)) == expected
    )


def test_splitting_skewed_buckets_preserves_connected_components(spark):
    fingerprints = sorted(
        {
            value - 2**63
            for value in generate_clustered_fingerprints(1, 600, centres=1)
            + generate_clustered_fingerprints(2, 100, centres=30)
        }
    )
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    assert (
        hamming_buckets(df, 3, 100)
        .groupBy("bucket")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 100
    )
    components_df = (
        hamming_components(df, bucket_rows=100)
        .groupBy("component")
        .agg(collect_set("fingerprint"))
    )
    assert {frozenset(group) for _, group in components_df.collect()} == {
        g for g in reference_groups(fingerprints) if len(g) > 1
    }


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark, as_if_large):
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    groups = reference_groups(fingerprints)
    min_ids = {
        g: min(
            (id_ for (id_, _), fp in zip(ROWS, fingerprints) if fp in g), key=id_order
        )
        for g in groups
    }
    expected = [
        (id_, fp, min_ids[g])
        for (id_, _), fp in zip(ROWS, fingerprints)
        for g in groups
        if fp in g
    ]
    assert max(map(len, groups)) > 2

    docs_df = with_conflicting_columns(documents(spark, ROWS))
    actual = [
        (id_, fp % 2**64, group)
        for id_, fp, group in near_duplicate_groups(docs_df).collect()
    ]
    assert Counter(actual) == Counter(expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(id_ for (id_,) in values(deduped_df, "doc_id")) == Counter(
        min_ids.values()
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
