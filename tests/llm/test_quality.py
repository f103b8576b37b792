"""Test text statistics against a Python reference, and learned quality rules against held-out labels."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod

from quotelens.llm import decision_list
from quotelens.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from quotelens.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
    with_statistics,
)
from quotelens.llm.queries import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, values

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_keep_mask(model, features):
    matches = [
        np.logical_and.reduce([cond.holds(features) for cond in rule.conditions])
        for rule in model.rules
    ]
    return ~np.logical_or.reduce(matches)


def test_statistics_match_reference_without_shuffle(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "x y"),
        (21, "z x y z"),
        (22, "x y z"),
        (23, "w w w w"),
    ]
    stats_df = with_statistics(with_conflicting_columns(documents(spark, rows)))
    assert values(stats_df, *BASE_COUNT_COLUMNS) == sorted(
        reference_counts(text) for _, text in rows
    )
    assert "Exchange" not in get_physical_plan(stats_df)


def test_base_check_thresholds_are_inclusive(spark):
    passage = generate_text(1, 20)
    texts = [
        generate_text(2, 49),
        generate_text(2, 50),
        f"{passage} {generate_text(3, 40)} {passage}",
        f"{passage} {generate_text(3, 39)} {passage}",
        None,
    ]
    evaluated_df = evaluate_quality(documents(spark, enumerate(texts)), DecisionList())
    assert values(evaluated_df.filter("kept AND NOT base_failed"), "doc_id") == [
        (1,),
        (2,),
    ]


def test_learns_conjunction_and_single_threshold_from_noisy_labels():
    rng = np.random.default_rng(1)

    def generate_dataset():
        features = {name: rng.random(4000) for name in "abcde"}
        return features, ~(
            (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
        )

    (train_features, train_labels), (test_features, test_labels) = (
        generate_dataset(),
        generate_dataset(),
    )
    model = learn_decision_list(
        train_features, train_labels ^ (rng.random(4000) < 0.05)
    )
    assert (compute_keep_mask(model, test_features) == test_labels).mean() > 0.99
    assert len(model.rules) <= 3
    assert learn_decision_list(train_features, rng.random(4000) < 0.8).rules == ()


@pytest.mark.parametrize("seed", range(5))
def test_best_condition_maximizes_gain_and_rule_counts_match_coverage(seed):
    rng = np.random.default_rng(seed)
    features = {name: rng.integers(0, 12, 400).astype(float) for name in "abc"}
    is_bad = features["a"] + features["b"] + rng.normal(0, 1, 400) > 15
    row_mask = rng.random(400) < 0.7

    def gain(condition):
        covered = is_bad[row_mask & condition.holds(features)]
        return (
            covered.sum() * np.log2(covered.mean() / is_bad[row_mask].mean())
            if covered.any()
            else 0
        )

    candidates = [
        Condition(name, above, cutoff + 0.5)
        for name in features
        for above in (False, True)
        for cutoff in range(11)
    ]
    assert gain(
        decision_list._best_condition(features, is_bad, row_mask)
    ) == pytest.approx(max(map(gain, candidates)))

    rules = learn_decision_list(features, ~is_bad).rules
    coverage = Counter()
    for i in range(400):
        row = {name: column[i] for name, column in features.items()}
        coverage[
            next(
                (
                    rule
                    for rule in rules
                    if all(cond.holds(row) for cond in rule.conditions)
                ),
                None,
            ),
            is_bad[i],
        ] += 1
    assert len(rules) > 1 and all(
        (rule.right, rule.wrong) == (coverage[rule, 1], coverage[rule, 0])
        for rule in rules
    )


def test_first_matching_rule_takes_precedence(spark):
    keep = Rule((Condition("id", True, 2.5),), True, 1, 0)
    reject = Rule((Condition("id", True, 0.0),), False, 1, 0)
    model = DecisionList((keep, reject))
    result_df = spark.range(4).select(
        "id", model.verdict().alias("verdict"), model.deciding_rule().alias("rule")
    )
    assert values(result_df) == [
        (0, True, None),
        (1, False, 2),
        (2, False, 2),
        (3, True, 1),
    ]


def test_rules_generalize_to_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out = pmod(F.hash("doc_id"), lit(2)) == 0
    model = learn_quality_rules(docs_df, labels_df.filter(~held_out))
    evaluated_df = (
        evaluate_quality(docs_df, model)
        .join(labels_df.filter(held_out), "doc_id")
        .filter("NOT base_failed")
    )
    keep_rates = dict(
        values(
            evaluated_df.groupBy("quality").agg(
                avg(col("kept").cast("int")).alias("share")
            )
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.3
    assert model == learn_quality_rules(
        docs_df.repartition(5), labels_df.filter(~held_out).repartition(3)
    )


def test_handles_edge_case_labels_and_rows(spark):
    # The low-quality documents are synthetic.
    bad_rows = [(100 + n, generate_text(n, 60).replace(" ", " $$ ")) for n in range(12)]
    good_rows = [(200 + n, generate_text(n, 60 + 9 * n)) for n in range(30)]
    label_rows = [
        *((id_, 0) for id_, _ in bad_rows),
        *((id_, 1) for id_, _ in good_rows),
        (200, 0),
        (None, 0),
        (201, None),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *bad_rows, *good_rows])
    ).withColumn("kept", lit("mine"))
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    filtered_df = drop_low_quality(docs_df, learn_quality_rules(docs_df, labels_df))
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [7, 7, 7, None, None, 2**63 - 2, 8, *range(200, 230)]
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(expected)
    assert learn_quality_rules(docs_df, labels_df, max_training_rows=1).rules == ()
    assert (
        drop_low_quality(
            docs_df.limit(0), learn_quality_rules(docs_df.limit(0), labels_df.limit(0))
        ).count()
        == 0
    )
