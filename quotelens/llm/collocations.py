"""Find the top collocations per language using best-first branch and bound over the phrase prefix tree.

A phrase with count ``a`` is split into two parts with counts ``l`` and ``r``. Its score is the minimum Dice coefficient
``2a / (l + r)`` over all split points, in millionths. A suffix is at least as frequent as the phrase itself, so
splitting after the first word gives an *upper bound* on the score of the phrase and of all its extensions:
``2a / (count of the first word + a)``.

The *frontier* starts as all frequent bigrams. Each iteration takes the batch of phrases with the highest bounds, scores
them in one pass over the corpus, and adds their extensions to the frontier. A language's *threshold* is the lowest
score that currently qualifies for its top N. Phrases whose bound is below the threshold are pruned along with all their
extensions, and the search ends when no remaining phrase can match or exceed it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from quotelens.llm import phrase_counts
from quotelens.llm.columns import sanitize_text
from quotelens.operators.joins import salted_join
from quotelens.operators.ordering import top_n_per_group
from quotelens.session import run_in_parallel, materialize
from quotelens.sources.store import create_empty_df

UNKNOWN_LANGUAGE = "und"

_PHRASE_KEYS = ["lang", "phrase"]
_SCORED_PHRASE_SCHEMA = "language bigint, lang string, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint"

# The initial batch size is this multiple of ``top``, and it grows by the same factor on each iteration.
_BATCH_GROWTH_FACTOR = 4

# Thresholds for up to this many languages are inlined in a filter; beyond that they are joined as a table.
_LISTED_LANGUAGES = 256


@dataclass(frozen=True)
class PhraseRules:
    """Candidate criteria and result limit for collocation mining.

    Attributes:
        top: The number of phrases to return per language.
        min_count, max_words: A candidate occurs at least ``min_count`` times and has 2 to ``max_words`` words.
        absorbed_percent: A candidate is dropped if a longer one containing it has this percentage of its occurrences.
    """

    top: int = 2000
    min_count: int = 30
    max_words: int = 4
    absorbed_percent: int = 80

    def __post_init__(self) -> None:
        if min(self.top, self.min_count, self.max_words - 1, self.absorbed_percent) < 1:
            raise ValueError(
                "top, min_count and absorbed_percent must be positive, and max_words at least 2"
            )


def _dice_score_sql(both: str, left: str, right: str) -> str:
    """Build the SQL for the floored Dice score, using decimals because the product can overflow 64 bits."""
    return f"CAST({both} AS DECIMAL(19)) * 2000000 DIV (CAST({left} AS DECIMAL(19)) + {right})"


def _with_upper_bound(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(
        "language",
        "words",
        "first_count",
        f"{_dice_score_sql('count', 'first_count', 'count')} AS bound",
    )


def _initial_frontier(corpus: DataFrame, rules: PhraseRules) -> DataFrame:
    counts = materialize(phrase_counts.count_pairs(corpus, rules.min_count))
    unigrams = counts.filter("parent % 2 = 0").selectExpr(
        "parent AS language", "word AS parent", "count AS first_count"
    )
    bigrams = salted_join(
        counts.filter("parent % 2 <> 0"),
        unigrams,
        ["parent"],
        "inner",
        spread_by="word",
    )
    return _with_upper_bound(bigrams.withColumn("words", array("parent", "word")))


def _prune_by_nth_value(
    nodes: DataFrame, reference: DataFrame, value_col: str, place: int
) -> DataFrame:
    """Drop nodes whose bound is below their language's ``place``-th largest ``value_col`` in ``reference``, if any.

    Values are rounded down to multiples of 1,000, which never over-prunes and leaves at most 1,001 rows to sort per
    language.
    """
    desc_window = Window.partitionBy("language").orderBy(desc(value_col))
    histogram = reference.groupBy(
        "language", expr(f"{value_col} - {value_col} % 1000").alias(value_col)
    ).count()
    histogram = histogram.withColumn("count", F.sum("count").over(desc_window))
    thresholds = (
        histogram.filter(col("count") >= place)
        .groupBy("language")
        .agg(F.max(value_col).alias("least"))
    )
    threshold_rows = thresholds.take(_LISTED_LANGUAGES + 1)
    if len(threshold_rows) <= _LISTED_LANGUAGES:
        cases = " ".join(
            f"WHEN {language}L THEN {threshold}L"
            for language, threshold in threshold_rows
        )
        return (
            nodes.filter(f"bound >= CASE language {cases} ELSE 0 END")
            if threshold_rows
            else nodes
        )
    with_thresholds = salted_join(
        nodes, materialize(thresholds), ["language"], "left", spread_by="words"
    )
    return with_thresholds.filter("bound >= coalesce(least, 0)").drop("least")


def _extend_phrases(counts: DataFrame, batch: DataFrame) -> DataFrame:
    extensions = counts.filter("size(words) > 2").withColumn(
        "parent", expr("slice(words, 1, size(words) - 1)")
    )
    parents = batch.selectExpr("words AS parent", "language", "first_count")
    return _with_upper_bound(
        salted_join(extensions, parents, ["parent"], "inner", spread_by="phrase")
    )


def _score_unsubsumed_phrases(
    counts: DataFrame, batch: DataFrame, rules: PhraseRules
) -> DataFrame:
    """Score the phrases in a batch that are not subsumed by a longer phrase.

    Checking candidates with exactly one more word is enough, as they are at least as frequent as their own extensions.
    """
    prefix = "substring_index(phrase, ' ', {})".format
    suffix = "substring_index(phrase, ' ', {} - size(words))".format
    subphrases = counts.filter("size(words) > 2").selectExpr(
        "lang",
        f"explode(array({prefix('size(words) - 1')}, {suffix(1)})) AS phrase",
        "count",
    )
    superphrase_counts = subphrases.groupBy(*_PHRASE_KEYS).agg(
        F.max("count").cast("decimal(19)").alias("around")
    )
    candidates = counts.withColumnRenamed("count", "a").join(
        batch.select("words", "language"), "words"
    )
    unsubsumed = candidates.join(superphrase_counts, _PHRASE_KEYS, "left").filter(
        f"around IS NULL OR 100 * around < {rules.absorbed_percent} * CAST(a AS DECIMAL(19))"
    )

    split_points = "sequence(1, size(words) - 1)"
    parts = f"array_union(flatten(transform({split_points}, k -> array({prefix('k')}, {suffix('k')}))), array(''))"
    phrase_parts = materialize(
        unsubsumed.selectExpr(*candidates.columns, f"explode({parts}) AS part")
    )
    part_counts = counts.selectExpr("lang", "phrase AS part", "count")
    with_part_counts = (
        salted_join(
            phrase_parts, part_counts, ["lang", "part"], "inner", spread_by="phrase"
        )
        .groupBy(candidates.columns)
        .agg(expr("map_from_entries(collect_list(struct(part, count))) AS f"))
    )
    left = f"f[{prefix('k')}]"
    right = f"f[{suffix('k')}]"
    split_score = f"struct({_dice_score_sql('a', left, right)} AS score, k, {left} AS l, {right} AS r)"
    scored = with_part_counts.withColumn(
        "cut", expr(f"array_min(transform({split_points}, k -> {split_score}))")
    )
    return scored.selectExpr(
        "language", *_PHRASE_KEYS, "a", "cut.l", "cut.r", "f[''] AS n", "cut.score"
    )


def _rank_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Rank the top phrases per language. Ties are unbounded, so take the top N per salted bucket first."""
    order = [desc("score"), desc("a"), "phrase"]
    salt = pmod(xxhash64("phrase"), lit(math.isqrt(scored.count() // top) + 1))
    top_per_bucket = top_n_per_group(
        scored.withColumn("lot", salt), ["lang", "lot"], order, top
    )
    ranked = top_n_per_group(top_per_bucket, ["lang"], order, top, "rank")
    return ranked.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def mine_collocations(
    documents: DataFrame,
    rules: PhraseRules = PhraseRules(),
    *,
    first_wave: int | None = None,
) -> DataFrame:
    """Return (lang, rank, phrase, a, l, r, n, score) for each language's top phrases; ``n`` is its total word count.

    ASCII letters are lowercased, and phrases never cross ``phrase_counts.PHRASE_DELIMITERS`` or a document boundary.
    If several splits tie for the lowest score, the first is used. Phrases are ranked by score, then count, then byte
    order. A null lang is treated as ``und`` and a null text as empty, and duplicate rows are all counted. Languages
    without candidates produce no rows. No other column is read. ``first_wave`` is the initial batch size per language
    and does not affect the result.
    """
    spark = documents.sparkSession
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNKNOWN_LANGUAGE))
    corpus = documents.select(lang.alias("lang"), sanitize_text().alias("text"))
    frontier, batch_size = (
        materialize(_initial_frontier(corpus, rules)),
        first_wave or _BATCH_GROWTH_FACTOR * rules.top,
    )
    bigram_filter = phrase_counts.PhraseBloomFilter.of(frontier)
    results = [create_empty_df(spark, StructType.fromDDL(_SCORED_PHRASE_SCHEMA))]

    while frontier_size := frontier.count():
        batch = (
            frontier
            if frontier_size <= batch_size
            else materialize(
                _prune_by_nth_value(frontier, frontier, "bound", batch_size)
            )
        )
        counts = materialize(
            phrase_counts.visit(
                corpus, batch, bigram_filter, rules.max_words, rules.min_count
            )
        )
        scored, expanded_frontier = run_in_parallel(
            spark,
            lambda: materialize(_score_unsubsumed_phrases(counts, batch, rules)),
            lambda: materialize(
                frontier.join(batch, "words", "left_anti").unionByName(
                    _extend_phrases(counts, batch)
                )
            ),
        )
        results.append(scored)
        frontier = materialize(
            _prune_by_nth_value(
                expanded_frontier, reduce(DataFrame.union, results), "score", rules.top
            )
        )
        batch_size *= _BATCH_GROWTH_FACTOR
    return _rank_top_phrases(reduce(DataFrame.union, results), rules.top)
