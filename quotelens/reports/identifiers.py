"""Data quality reports on identifier, ticker and mapping issues that cause missed or incorrect quote matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    sort_array,
    when,
)

from quotelens.functions.text import (
    first_matching_label,
    normalize_identifier,
    is_ticker,
    join_ticker,
)
from quotelens.operators import graph
from quotelens.operators.aliases import mapping_edges, split_validated_ids
from quotelens.operators.joins import salted_join
from quotelens.operators.matching import IDENTIFIERS, AliasIndex
from quotelens.session import materialize


def ticker_audit(
    universe: DataFrame, tickers: DataFrame, instrument_ids: DataFrame
) -> DataFrame:
    """Audit master tickers, given as distinct (sec_id, ticker) rows, and return one ``finding`` per sec_id.

    Findings are MISSING, CONFLICT (multiple tickers), UNSPLITTABLE, UNCONFIRMED (no validated ticker), DIFFERS and OK.
    """
    master = tickers.groupBy("sec_id").agg(
        count("ticker").alias("ticker_count"), F.max("ticker").alias("master_ticker")
    )
    ids, validated = split_validated_ids(instrument_ids)
    validated = (
        validated.dropna()
        .selectExpr("id_set", "ticker AS master_ticker", "true AS agrees")
        .distinct()
    )
    members = ids.select("id_set", "sec_id").distinct()
    sets_with_ticker = validated.select("id_set").distinct()
    confirmations = (
        salted_join(members, sets_with_ticker, ["id_set"], "inner", spread_by="sec_id")
        .join(master, "sec_id")
        .join(validated, ["id_set", "master_ticker"], "left")
        .groupBy("sec_id")
        .agg((count("agrees") > 0).alias("agrees"))
    )
    checks = {
        "MISSING": col("ticker_count") == 0,
        "CONFLICT": col("ticker_count") > 1,
        "UNSPLITTABLE": ~is_ticker(col("master_ticker")),
        "UNCONFIRMED": col("agrees").isNull(),
        "DIFFERS": ~col("agrees"),
    }
    return (
        universe.select("sec_id")
        .distinct()
        .join(master, "sec_id", "left")
        .join(confirmations, "sec_id", "left")
        .fillna({"ticker_count": 0})
        .select(
            "sec_id",
            "ticker_count",
            "master_ticker",
            first_matching_label(checks, "OK").alias("finding"),
        )
    )


def ambiguous_identifiers(aliases: DataFrame) -> DataFrame:
    """Find CUSIPs, ISINs and tickers that map to multiple securities, each with a sorted list of sec_ids."""
    security_identifiers = aliases.select(
        "sec_id",
        col("cusip").alias("CUSIP"),
        col("isin").alias("ISIN"),
        when(col("shelf").isNotNull(), join_ticker()).alias("TICKER"),
    )
    return (
        security_identifiers.unpivot("sec_id", None, "id_kind", "id_value")
        .filter(col("id_value").isNotNull())
        .distinct()
        .groupBy("id_kind", "id_value")
        .agg(
            count("*").alias("security_count"),
            sort_array(collect_list("sec_id")).alias("sec_ids"),
        )
        .filter(col("security_count") > 1)
    )


def _with_component_aggregates(members: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Add component aggregates to (node, component) rows via a salted join, as one component may hold most nodes."""
    members = materialize(members)
    component_stats = members.groupBy("component").agg(*agg_exprs)
    member_ids = members.selectExpr("node AS id_value", "component")
    return salted_join(
        member_ids, component_stats, ["component"], "inner", spread_by="id_value"
    ).drop("component")


def mapping_cycles(mappings: DataFrame) -> DataFrame:
    """Return every identifier in a mapping cycle, with the cycle's minimum ID and size."""
    members = graph.find_cycles(mapping_edges(mappings))
    return _with_component_aggregates(
        members, F.min("node").alias("cycle_id"), count("*").alias("cycle_size")
    )


def identifier_families(
    securities: DataFrame, mappings: DataFrame, bond_info: DataFrame
) -> DataFrame:
    """Assign each identifier a family: its connected component in the undirected graph of mappings and vendor rows.

    A ``master_count`` above 1 means that the security master lists the instrument more than once.
    """
    edges = mappings.selectExpr("orig_id AS src", "alias_id AS dst").union(
        bond_info.select("cusip", "isin")
    )
    nodes = (
        edges.selectExpr("explode(array(src, dst)) AS node", "false AS in_master")
        .union(securities.selectExpr("sec_id", "true"))
        .dropna()
        .groupBy("node")
        .agg(bool_or("in_master").alias("in_master"))
    )
    members = nodes.join(graph.connected_components(edges.dropna()), "node", "left")
    return _with_component_aggregates(
        members.withColumn("component", coalesce("component", "node")),
        F.min("node").alias("family_id"),
        count("*").alias("family_size"),
        count_if("in_master").alias("master_count"),
    )


def unmatched_identifiers(eligible: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find quoted identifiers that match no security. ``near_match`` flags those that differ only in case or padding.

    Quotes with the same identifiers match the same securities, so they are deduplicated before the lookup.
    """
    quoted_ids = materialize(
        eligible.groupBy(*IDENTIFIERS).agg(
            F.min("quote_id").alias("quote_id"),
            count("*").alias("quote_count"),
            count_distinct("contributor").alias("contributor_count"),
            F.max("quote_time").alias("last_quote_time"),
        )
    )
    aliases = materialize(aliases)
    normalized_columns = {name: normalize_identifier(col(name)) for name in IDENTIFIERS}
    exact_matches = AliasIndex(aliases).hits(quoted_ids).select("quote_id")
    near_matches = AliasIndex(aliases.withColumns(normalized_columns)).hits(
        quoted_ids.withColumns(normalized_columns)
    )
    return (
        quoted_ids.join(exact_matches, "quote_id", "left_anti")
        .join(
            near_matches.selectExpr("quote_id", "true AS near_match").distinct(),
            "quote_id",
            "left",
        )
        .fillna({"near_match": False})
        .drop("quote_id")
    )


def closure_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two closures, returning each alias's hop counts and change kind: GAINED, LOST, REROUTED or SAME."""
    hop_columns = ("hops_before", "hops_after")
    old_closure, new_closure = (
        closure.withColumnRenamed("hops", name)
        for closure, name in zip((before, after), hop_columns)
    )
    old_hops, new_hops = map(col, hop_columns)
    change_kind = first_matching_label(
        {
            "GAINED": old_hops.isNull(),
            "LOST": new_hops.isNull(),
            "REROUTED": old_hops != new_hops,
        },
        "SAME",
    )
    return (
        old_closure.unionByName(new_closure, allowMissingColumns=True)
        .groupBy("sec_id", "alias_id", "alias_type")
        .agg(*(F.max(name).alias(name) for name in hop_columns))
        .withColumn("change_kind", change_kind)
    )
