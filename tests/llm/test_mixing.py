"""Test per-source targets, tree-based shard allocation and source mixing invariants."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from quotelens.llm.mixing import (
    capped_targets,
    cycled_weights,
    mix_sources,
    allocate_shard_blocks,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, spark_settings

ROWS = [
    *((n, generate_text(n, 5 + n % 20), "hot") for n in range(400)),
    *((400 + n, generate_text(n, 10), "Tiny") for n in range(5)),
    *((500 + n, generate_text(n, 12), "é") for n in range(150)),
    *((700 + n, generate_text(n, 9), None) for n in range(300)),
    (1000, None, "void"),
]


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert capped_targets([10, 60, 930], [5, 2, 1], 1000, 3) == [30, 180, 790]
    assert capped_targets([10, 500, 490, 0], [5, 2, 1, 5], 1000, 3) == [
        30,
        Fraction(1940, 3),
        Fraction(970, 3),
        0,
    ]
    assert capped_targets([10, 10], [1, 0], 1000, 3) == [30, 0]


def test_shard_allocation_splits_quotas_exactly_into_disjoint_ranges():
    quotas = np.array([1000, 0, 37, 1, 250])
    offsets, counts = map(
        np.array,
        zip(*(allocate_shard_blocks(quotas, 13, shard, seed=4) for shard in range(13))),
    )
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_block_counts_follow_hypergeometric_distribution():
    block_counts = [
        allocate_shard_blocks(np.array([30, 70]), 5, 3, seed)[1][0]
        for seed in range(3000)
    ]
    assert np.mean(block_counts) == pytest.approx(20 * 0.3, abs=0.15)
    assert np.var(block_counts) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


def test_mix_approximates_source_targets_regardless_of_partitioning(spark):
    def build_mix(docs_df):
        return mix_sources(
            docs_df, cycled_weights(5, 2, 1), shard_words=2500, block_words=40
        )

    mix = build_mix(documents(spark, ROWS))
    usage = mix.usage().collect()
    by_source = defaultdict(list)
    for row in usage:
        by_source[row.source].append(row)
    # In code point order the sources are Tiny, hot, void, é and null, so their weights are 5, 2, 1, 5 and 2.
    targets = {"Tiny": 150, "hot": 2400, "void": 0, "é": 5400, None: 2400}
    assert {source: rows[0].target for source, rows in by_source.items()} == targets
    for source, rows in by_source.items():
        assert sum(row.taken for row in rows) == targets[source]
        repeats = [row.taken / row.size for row in rows if row.size] or [0]
        assert max(repeats) <= 3 and max(repeats) - min(repeats) <= 1

    mixed_rows = (
        mix.rows()
        .select("doc_id", "shard", "source", spark_partition_id().alias("task"))
        .collect()
    )
    rounded_repeats = Counter(
        {
            row.doc_id: (row.taken + (row.size - 1) // 2) // row.size
            for row in usage
            if row.size
        }
    )
    assert Counter(row.doc_id for row in mixed_rows) == rounded_repeats
    word_doc_ids = [
        row.doc_id for row in mix.exact_rows().collect() for _ in split_words(row.text)
    ]
    assert Counter(word_doc_ids) == Counter({row.doc_id: row.taken for row in usage})
    assert {(row.shard, row.task) for row in mixed_rows} == {
        (shard, shard) for shard in range(5)
    }
    assert len({row.source for row in mixed_rows[:30]}) >= 3
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repartitioned_rows = (
            build_mix(documents(spark, ROWS[::-1], 7))
            .rows()
            .select("doc_id", "shard")
            .collect()
        )
    assert repartitioned_rows == [(row.doc_id, row.shard) for row in mixed_rows]


def test_edge_case_rows_are_sampled_as_separate_documents(spark, as_if_large):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    mix = mix_sources(docs_df, {None: 1}, total_words=10**9, max_repeats=2)
    assert Counter((row.doc_id, row.taken) for row in mix.usage().collect()) == Counter(
        (doc_id, 2 * len(split_words(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    mixed_df = mix.rows()
    assert mixed_df.drop("shard").dtypes == docs_df.dtypes
    # The sampling plan is shuffled once and the documents twice: to join with the plan, then to partition by shard.
    assert get_physical_plan(mixed_df).count(") Exchange") == 3
    assert Counter(map(tuple, mixed_df.select("doc_id", "text").collect())) == Counter(
        [row for row in EDGE_CASE_ROWS if split_words(row[1])] * 2
    )


def test_handles_empty_input_and_rejects_too_many_sources(spark):
    mix = mix_sources(documents(spark, []), cycled_weights(1))
    assert mix.rows().count() == mix.usage().count() == 0
    with pytest.raises(ValueError, match="more than 4 sources"):
        mix_sources(documents(spark, ROWS), cycled_weights(1), max_sources=4)
