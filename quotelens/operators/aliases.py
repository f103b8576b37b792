"""Resolve security aliases from identifier mappings, vendor lookups and tickers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from quotelens.functions.text import split_ticker
from quotelens.operators.graph import reachable
from quotelens.operators.joins import skew_join, salted_join
from quotelens.session import materialize


def mapping_edges(mappings: DataFrame) -> DataFrame:
    """Convert identifier mappings to graph edges, dropping those with a null endpoint."""
    return mappings.selectExpr("orig_id AS src", "alias_id AS dst").filter(
        "src IS NOT NULL AND dst IS NOT NULL"
    )


def _traverse_aliases(
    roots: DataFrame, mappings: DataFrame, max_hops: int | None = None
) -> DataFrame:
    # The struct distinguishes a mapping with a null alias_type from a start node, which has no mapping.
    edges = mappings.selectExpr(
        "orig_id AS src", "alias_id AS dst", "struct(alias_type) AS via"
    ).dropna(subset="src")
    reached = reachable(roots, edges, max_hops).filter("via IS NOT NULL")
    return reached.selectExpr(
        "root AS sec_id", "node AS alias_id", "via.alias_type", "hops"
    )


def identifier_closure(
    universe: DataFrame, mappings: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Return the transitive closure: every (alias_id, alias_type) reachable from each sec_id, with minimum ``hops``.

    Mappings are directed, so an identifier may belong to several securities, and a security is its own alias only
    through a cycle. A mapping with a null alias_id produces a row but is not traversed further.
    """
    return _traverse_aliases(universe.selectExpr("sec_id AS root"), mappings, max_hops)


def restart_depths(
    closure: DataFrame, changed_mappings: DataFrame, changed_roots: DataFrame
) -> DataFrame:
    """Return, for each affected sec_id, the ``depth`` up to which its closure is guaranteed to be unchanged.

    This is the distance to the nearest identifier that gained or lost a mapping, since no shorter path can use one.
    ``closure`` is the closure before the change and must include each sec_id as its own alias at 0 hops.
    """
    sources = changed_mappings.selectExpr("orig_id AS alias_id").distinct()
    affected = salted_join(
        closure, sources, ["alias_id"], "left_semi", spread_by="sec_id"
    ).select("sec_id", "hops")
    return (
        affected.union(changed_roots.selectExpr("sec_id", "0"))
        .groupBy("sec_id")
        .agg(F.min("hops").alias("depth"))
    )


def resume_closure(
    closure: DataFrame, restarts: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Update the closure incrementally: keep rows up to the ``restart_depths`` and resume the traversal from there.

    Deeper rows are recomputed, so an alias is retained if and only if it is still reachable, and disconnected cycles
    are dropped. ``closure`` must include the current roots at 0 hops.
    """
    with_depth = salted_join(
        closure, restarts, ["sec_id"], "left", spread_by="alias_id"
    )
    reached = _traverse_aliases(
        with_depth.filter("hops = depth").selectExpr(
            "sec_id AS root", "alias_id AS node"
        ),
        mappings,
    )
    reached = salted_join(reached, restarts, ["sec_id"], "inner", spread_by="alias_id")
    combined = with_depth.filter("depth IS NULL OR hops <= depth").unionByName(
        reached.withColumn("hops", expr("depth + hops"))
    )
    return (
        combined.filter("hops > 0")
        .groupBy("sec_id", "alias_id", "alias_type")
        .agg(F.min("hops").alias("hops"))
    )


def route_identifier(identifier: str, kind: str) -> list[Column]:
    """Return cusip and isin columns, each holding the identifier if the ``kind`` column matches and null otherwise."""
    return [
        when(col(kind) == name.upper(), col(identifier)).alias(name)
        for name in ("cusip", "isin")
    ]


def with_self_aliases(closure: DataFrame, universe: DataFrame) -> DataFrame:
    """Return distinct (sec_id, cusip, isin) rows for each security's own and mapped identifiers."""
    mapped_aliases = closure.select(
        "sec_id", *route_identifier("alias_id", "alias_type")
    )
    self_aliases = universe.select("sec_id", *route_identifier("sec_id", "sec_id_type"))
    return mapped_aliases.unionByName(self_aliases).distinct()


def backfill_ids(with_vendor: DataFrame) -> DataFrame:
    """Fill a missing cusip or isin from the vendor's row for the security's own identifier."""
    filled = {name: coalesce(name, f"vendor_{name}") for name in ("cusip", "isin")}
    return with_vendor.withColumns(filled).drop("vendor_cusip", "vendor_isin")


def security_aliases(
    universe: DataFrame, closure: DataFrame, bond_info: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Return the distinct combinations of CUSIP, ISIN and ticker tokens by which dealers may quote each security.

    ``tickers`` holds (sec_id, ticker). Every alias of a security is paired with each of its tickers.
    """
    tokens = tickers.select("sec_id", *split_ticker(col("ticker"))).distinct()
    vendor_ids = bond_info.selectExpr(
        "cusip AS sec_id", "cusip AS vendor_cusip", "isin AS vendor_isin"
    ).distinct()
    joined = skew_join(
        materialize(with_self_aliases(closure, universe)),
        [vendor_ids, tokens],
        "sec_id",
        "left",
    )
    return backfill_ids(joined).distinct()


def split_validated_ids(
    instrument_ids: DataFrame, ticker_type: str = "TICKER"
) -> tuple[DataFrame, DataFrame]:
    """Split validated identifiers into CUSIPs and ISINs (id_set, id_type, sec_id) and tickers (id_set, ticker)."""
    validated = instrument_ids.filter(col("validated") == "Y")
    ids = validated.filter(
        col("id_type").isin("CUSIP", "ISIN") & col("id_value").isNotNull()
    )
    tickers = validated.filter(col("id_type") == ticker_type)
    return ids.selectExpr(
        "id_set", "id_type", "id_value AS sec_id"
    ), tickers.selectExpr("id_set", "id_value AS ticker")


def validated_tickers(
    instrument_ids: DataFrame, ticker_type: str = "TICKER"
) -> DataFrame:
    """Join validated CUSIPs and ISINs to validated tickers on id_set. Duplicate rows fan out in the join."""
    ids, tickers = split_validated_ids(instrument_ids, ticker_type)
    return skew_join(ids, [tickers], "id_set", "inner")
