"""Test collocation mining against brute-force phrase counting. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from quotelens.llm import collocations, phrase_counts
from quotelens.llm.collocations import PhraseRules, mine_collocations
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import get_physical_plan, values


def reference_collocations(rows, rules):
    counts_by_lang = {}
    for lang, text in rows:
        lang_counts = counts_by_lang.setdefault(
            "und" if lang is None else lang, Counter()
        )
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = segment.split()
            lang_counts[()] += len(words)
            for size in range(1, rules.max_words + 1):
                lang_counts.update(zip(*(words[offset:] for offset in range(size))))
    results = []
    for lang, freq in counts_by_lang.items():
        candidates, scored = [
            words for words in freq if len(words) > 1 and freq[words] >= rules.min_count
        ], []
        subsumed = {
            longer[start:end]
            for longer in candidates
            for start in range(len(longer))
            for end in range(start + 2, len(longer) + (start > 0))
            if 100 * freq[longer] >= rules.absorbed_percent * freq[longer[start:end]]
        }
        for words in set(candidates) - subsumed:
            score, k = min(
                (2_000_000 * freq[words] // (freq[words[:k]] + freq[words[k:]]), k)
                for k in range(1, len(words))
            )
            scored.append(
                (
                    -score,
                    -freq[words],
                    b" ".join(words),
                    freq[words[:k]],
                    freq[words[k:]],
                )
            )
        for rank, (score, neg_count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[: rules.top], start=1
        ):
            results.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    left_count,
                    right_count,
                    freq[()],
                    -score,
                )
            )
    return sorted(results)


def generate_phrase_texts(seed, count=150):
    """Generate (lang, text) rows mixing random words with fixed phrases, some overlapping or nested."""
    rng = random.Random(seed)
    phrases = [
        "New York",
        "new york city hall",
        "ad hoc",
        "ÉTAT major",
        "état major",
        "a a a a a",
        "\uff33 \U0001d412",
    ]
    phrases += ["\U0001d413 \uff34", "in the long run", "the long way", "x y z", "y z"]
    fragments = [
        *phrases,
        *(f"w{i}" for i in range(12)),
        *["the", "a"] * 4,
        ".",
        ",",
        "\r",
        "\t",
        "?",
    ]
    return [
        (
            rng.choice(["en", "en", "de", "und", None]),
            " ".join(rng.choices(fragments, k=30)),
        )
        for _ in range(count)
    ]


def create_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(3)


@pytest.fixture
def visited(monkeypatch):
    """Record the number of phrases in each batch passed to `phrase_counts.visit`."""
    batch_sizes = []
    original_visit = phrase_counts.visit
    monkeypatch.setattr(
        phrase_counts,
        "visit",
        lambda *args: batch_sizes.append(args[1].count()) or original_visit(*args),
    )
    return batch_sizes


def test_small_top_k_is_exact_with_most_candidates_pruned(spark, visited, as_if_large):
    rows = generate_phrase_texts(1)
    rules = PhraseRules(top=4, min_count=3)
    assert values(
        mine_collocations(create_corpus_df(spark, rows), rules, first_wave=2)
    ) == reference_collocations(rows, rules)
    all_candidates = reference_collocations(
        rows, PhraseRules(top=10**6, min_count=3, absorbed_percent=101)
    )
    assert len(visited) > 2 and sum(visited) < len(all_candidates) / 5


def test_full_ranking_is_exact_with_saturated_prefilter(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "_MAX_CELL_BITS", 5)
    rows = generate_phrase_texts(2)
    rules = PhraseRules(top=10_000, min_count=4, max_words=5, absorbed_percent=60)
    assert values(
        mine_collocations(create_corpus_df(spark, rows), rules)
    ) == reference_collocations(rows, rules)


def test_longer_phrase_tied_at_score_cutoff_ranks_by_count(spark):
    rows = [("en", "b c. d e. " * 3 + "p q r s. " * 4)]
    actual = values(
        mine_collocations(
            create_corpus_df(spark, rows), PhraseRules(top=2, min_count=3), first_wave=1
        )
    )
    assert actual == [
        ("en", 1, "p q r s", 4, 4, 4, 28, 1_000_000),
        ("en", 2, "b c", 3, 3, 3, 28, 1_000_000),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rules = PhraseRules(top=30, min_count=2, max_words=2)
    result_df = mine_collocations(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), rules
    )
    assert values(result_df) == reference_collocations(
        [(None, text) for _, text in EDGE_CASE_ROWS], rules
    )


def test_returns_no_rows_without_candidates(spark):
    for rows in ([], [("en", None), (None, ""), ("de", "once only")]):
        result_df = mine_collocations(create_corpus_df(spark, rows))
        assert result_df.isEmpty() and result_df.columns == [
            "lang",
            "rank",
            "phrase",
            "a",
            "l",
            "r",
            "n",
            "score",
        ]
    with pytest.raises(ValueError, match="max_words"):
        PhraseRules(max_words=1)


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**62 + 1
    left_count = 2**63 - 1
    right_count = 2**63 - 3
    actual = spark.sql(
        f"SELECT {collocations._dice_score_sql(f'{phrase_count}L', f'{left_count}L', f'{right_count}L')}"
    ).first()[0]
    assert actual == 2_000_000 * phrase_count // (left_count + right_count)


@pytest.mark.parametrize(
    ("listed", "joins"),
    [(2, False), (1, True)],
    ids=["few languages", "many languages"],
)
def test_frontier_pruning_avoids_join_for_few_languages(
    spark, monkeypatch, listed, joins
):
    bounds_by_lang = {-(2**63): [9000, 5500, 5000, 4999], 2: [3000, 2000, 1000], 4: [7]}
    rows = [
        (language, [bound], bound)
        for language, bounds in bounds_by_lang.items()
        for bound in bounds
    ]
    nodes_df = spark.createDataFrame(
        rows, "language long, words array<long>, bound long"
    )
    monkeypatch.setattr(collocations, "_LISTED_LANGUAGES", listed)
    pruned_df = collocations._prune_by_nth_value(nodes_df, nodes_df, "bound", 2)
    assert values(pruned_df, "bound") == [
        (7,),
        (2000,),
        (3000,),
        (5000,),
        (5500,),
        (9000,),
    ]
    assert ("Join" in get_physical_plan(pruned_df)) == joins
