"""Matching of quotes to securities by CUSIP, ISIN or ticker.

Spark can only execute an OR join condition as a nested loop join. This module rewrites it as a single equi-join: each
side gets a join key for every combination of match methods, and a security's matching alias rows are counted by
inclusion-exclusion (matches on one method, minus those on two, plus those on all three). A quote therefore joins to a
security at most seven times, regardless of how many aliases the security has.

An index that is too large to broadcast is joined to the quotes' distinct identifier combinations (the ``spelling``
column) rather than to the quotes themselves. Each quote is then shuffled once to join with its resolved identifiers.
Bloom filters drop most unmatched keys and identifier combinations before they are shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    get,
    grouping,
    lit,
    octet_length,
)

from quotelens.functions.text import TICKER_PARTS
from quotelens.operators.joins import KeySalter, salted_join, bloom_prefilter
from quotelens.session import broadcast_bytes, materialize, repartition_evenly

IDENTIFIERS = ("cusip", "isin", *TICKER_PARTS)

# Match methods in order of precedence, and the columns that each compares.
_MATCH_METHODS = {"CUSIP": ("cusip",), "ISIN": ("isin",), "TICKER": TICKER_PARTS}

# Memory used by an index row in addition to its two strings.
_ROW_OVERHEAD_BYTES = 64


def _method_key_sql(method: str) -> str:
    """Return SQL for a match method's string join key, which is null if a required identifier is missing.

    Each identifier is suffixed with the method's initial and its own length, so different identifiers never collide,
    even when several keys are concatenated.
    """
    parts = (
        f"{name}, '{method[0]}', nullif(octet_length({name}), 0)"
        for name in _MATCH_METHODS[method]
    )
    return f"concat({', '.join(parts)})"


def _method_key_exprs() -> list[str]:
    return [f"{_method_key_sql(method)} AS _{method}" for method in _MATCH_METHODS]


def _explode_key_combinations(df: DataFrame) -> DataFrame:
    """Replace the ``_method_key_exprs`` columns with one row per combination of non-null keys."""
    key_structs = (
        f"struct(concat({', '.join(f'_{method}' for method in methods)}) AS match_key,"
        f" {list(_MATCH_METHODS).index(methods[0])} AS way, {1 if len(methods) % 2 else -1} AS sign)"
        for size in range(len(_MATCH_METHODS))
        for methods in itertools.combinations(_MATCH_METHODS, size + 1)
    )
    return (
        df.selectExpr("*", f"inline(array({', '.join(key_structs)}))")
        .filter("match_key IS NOT NULL")
        .drop(*(f"_{method}" for method in _MATCH_METHODS))
    )


def _with_match_keys(df: DataFrame) -> DataFrame:
    """Explode each row by its available method combinations. Rows share a match_key if all those methods match."""
    return _explode_key_combinations(df.selectExpr("*", *_method_key_exprs()))


def _select_match_columns(hits: DataFrame, quotes: DataFrame) -> DataFrame:
    matched_by = get(lit(list(_MATCH_METHODS)), col("way")).alias("matched_by")
    return hits.select(
        "quote_id", "sec_id", "copies", matched_by, *quotes.drop("quote_id").columns
    )


class ResolvedIdentifiers:
    """Quotes whose distinct identifier combinations are resolved to securities using an index's ``counts``.

    Attributes:
        values: The distinct values of ``value_cols``, computed in the same pass as the identifier combinations.
    """

    def __init__(
        self, quotes: DataFrame, counts: DataFrame, value_cols: Sequence[str] = ()
    ) -> None:
        key_cols = [f"_{method}" for method in _MATCH_METHODS]
        id_key = concat_ws("", *key_cols)
        keyed = quotes.selectExpr("*", *_method_key_exprs())
        groups = keyed.groupingSets(
            [key_cols, value_cols] if value_cols else [key_cols], *key_cols, *value_cols
        )
        groups = materialize(
            groups.agg(
                count("*").alias("key_rows"), grouping(key_cols[0]).alias("listed")
            )
        )
        self.values = groups.filter("listed = 1").select(*value_cols)
        distinct_ids = groups.filter("listed = 0").select(
            *key_cols, "key_rows", id_key.alias("spelling")
        )
        match_keys = _explode_key_combinations(distinct_ids.drop("key_rows"))
        candidates = bloom_prefilter(match_keys, counts, "match_key")
        self._resolved = (
            salted_join(
                candidates,
                counts,
                ["match_key"],
                "inner",
                spread_by="spelling",
                counted_on=match_keys,
            )
            .groupBy("spelling", "sec_id")
            .agg(F.min("way").alias("way"), expr("sum(sign * alias_rows) AS copies"))
        )
        self._salting = KeySalter(
            keyed.withColumn("spelling", id_key).drop(*key_cols),
            ["spelling"],
            "quote_id",
            distinct_ids,
        )

    @cached_property
    def _stored(self) -> DataFrame:
        return materialize(self._resolved)

    def most_per_security(self) -> int:
        """Return the maximum number of identifier combinations that resolve to a single security."""
        return (
            self._stored.groupBy("sec_id").count().agg(F.max("count")).first()[0] or 0
        )

    def _resolve(self, df: DataFrame, resolved: DataFrame, how: str) -> DataFrame:
        return df.join(self._salting.repeat(resolved), self._salting.keys, how).drop(
            *self._salting.keys
        )

    def hits(self, how: str = "inner") -> DataFrame:
        """Return one row per quote and matching security. A left join also keeps unmatched quotes."""
        return self._resolve(self._salting.rows, self._resolved, how)

    def merged_hits(self, group_cols: Sequence[str], *aggs: Column) -> DataFrame:
        """Return ``hits`` with each task's quotes pre-aggregated by identifiers and ``group_cols`` using ``aggs``.

        The aggregation and the join share one shuffle and one sort.
        """
        keys = self._salting.keys
        quotes = bloom_prefilter(self._salting.rows, self._stored, "spelling")
        merged = (
            repartition_evenly(quotes, *keys)
            .groupBy(*keys, *group_cols)
            .agg(count("*").alias("_quotes"), *aggs)
        )
        hits = self._resolve(merged, self._stored, "inner")
        return hits.withColumn("copies", expr("copies * _quotes")).drop("_quotes")


class AliasIndex:
    """A materialized lookup index over an alias table. ``securities`` is its approximate number of securities."""

    def __init__(self, aliases: DataFrame) -> None:
        counts = (
            _with_match_keys(aliases)
            .groupBy("match_key", "sec_id")
            .agg(count("*").alias("alias_rows"))
        )
        self._counts = materialize(counts)
        row_bytes = (
            2 * octet_length("match_key") + octet_length("sec_id") + _ROW_OVERHEAD_BYTES
        )
        size, self.securities = self._counts.agg(
            F.sum(row_bytes), approx_count_distinct("sec_id", rsd=0.2)
        ).first()
        self._bytes = size or 0

    @property
    def is_broadcast(self) -> bool:
        """Whether the measured index is small enough to broadcast, which avoids shuffling the quotes."""
        return self._bytes <= broadcast_bytes(self._counts.sparkSession)

    def spellings(
        self, quotes: DataFrame, value_cols: Sequence[str] = ()
    ) -> ResolvedIdentifiers:
        """Resolve the distinct identifier combinations in a batch of quotes. Works for an index of any size."""
        return ResolvedIdentifiers(quotes, self._counts, value_cols)

    def hits(self, quotes: DataFrame) -> DataFrame:
        """Return one or more rows per quote and matching security, whose signed ``copies`` sum to those of ``match``.

        Callers that only sum copies and take minimums or maximums can use this to save a shuffle.
        """
        if not self.is_broadcast and not quotes.isStreaming:
            return self.spellings(quotes).hits()
        counts = broadcast(self._counts) if self.is_broadcast else self._counts
        joined = _with_match_keys(quotes).join(counts, "match_key")
        return joined.withColumn("copies", expr("sign * alias_rows")).drop(
            "match_key", "sign", "alias_rows"
        )

    def match(self, quotes: DataFrame) -> DataFrame:
        """Return one row per quote and matching security.

        Adds ``sec_id``, ``copies`` (the number of its alias rows that match by any method) and ``matched_by`` (the
        highest-precedence method that matched).
        """
        hits = self.hits(quotes)
        quote_cols = [name for name in quotes.columns if name != "quote_id"]
        if self.is_broadcast:
            # Grouping by the quote columns, rather than aggregating them, allows a hash aggregate instead of a sort.
            aggs = [F.sum("copies").alias("copies"), F.min("way").alias("way")]
            hits = hits.groupBy("quote_id", "sec_id", *quote_cols).agg(*aggs)
        return _select_match_columns(hits, quotes)

    def match_or_keep(self, quotes: DataFrame) -> DataFrame:
        """Match a batch of quotes like ``match``, but keep unmatched quotes with a null sec_id."""
        return _select_match_columns(self.spellings(quotes).hits("left"), quotes)
