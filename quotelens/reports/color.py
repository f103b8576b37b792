"""Reports on why quotes were selected or rejected as color, and on color coverage of the universe."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    when,
)

from quotelens.functions.text import first_matching_label
from quotelens.operators import picking
from quotelens.operators.color import flag_outliers
from quotelens.operators.joins import collect_distinct_days, explode_days, salted_join
from quotelens.operators.matching import AliasIndex
from quotelens.operators.ordering import exact_quantiles
from quotelens.operators.picking import SECURITY_DAY, RANKING_COLUMNS
from quotelens.operators.quotes import eligible_quotes, unused_quotes
from quotelens.operators.universe import join_sectors
from quotelens.session import materialize
from quotelens.settings import ColorRules


def _picked_price() -> Column:
    """Aggregate a day's price levels to the price that passed all filters, or null if none did."""
    return F.max(when(col("dropped_by").isNull(), col("price"))).alias("price")


def band_outliers(
    picks: DataFrame, attributes: DataFrame, rules: ColorRules
) -> DataFrame:
    """Return picks outside the price band. ``survives`` flags those kept because the security passes on another day."""
    return (
        flag_outliers(picks, attributes, rules)
        .filter("outlier")
        .select(
            *SECURITY_DAY,
            "quote_id",
            "contributor",
            "price",
            first_matching_label({"LOW": col("price") < rules.band[0]}, "HIGH").alias(
                "band_side"
            ),
            "passing_days",
            (col("passing_days") > 0).alias("survives"),
        )
    )


def quote_outcomes(
    quotes: DataFrame, index: AliasIndex, rules: ColorRules
) -> DataFrame:
    """Return each raw quote's ``outcome`` per matched security: the check or step that dropped it, or PICKED."""
    level_key = [*SECURITY_DAY, *RANKING_COLUMNS, "price"]
    ranked = index.match(
        picking.with_ranking_columns(eligible_quotes(quotes, rules), rules)
    )
    matched = materialize(ranked.select(*level_key, "quote_id", "quote_time", "copies"))
    levels = picking.apply_level_filters(
        picking.aggregate_price_levels(matched), matched
    )
    level_outcomes = levels.select(
        *level_key, "dropped_by", col("first.quote_id").alias("first_id")
    )
    outcome = coalesce(
        "dropped_by",
        first_matching_label({"PICKED": col("quote_id") == col("first_id")}, "LATER"),
    )
    matched_outcomes = salted_join(
        matched, level_outcomes, level_key, "inner", spread_by="quote_id"
    )
    unused_outcomes = unused_quotes(quotes, matched, rules).selectExpr(
        "quote_id", "reason AS outcome"
    )
    return matched_outcomes.select(
        "quote_id", "sec_id", outcome.alias("outcome")
    ).unionByName(unused_outcomes, allowMissingColumns=True)


def colorless_days(
    eligible: DataFrame, index: AliasIndex, rules: ColorRules
) -> DataFrame:
    """Find security-days with quotes but no pick, due to TAINTED_LEADER or SPLIT_MEDIAN (with both middle prices)."""
    levels = picking.aggregate_price_levels(
        index.match(picking.with_ranking_columns(eligible, rules)), quotes=count("*")
    )
    middle_price = when(col("middle"), col("price"))
    reasons = {
        "TAINTED_LEADER": count(middle_price) == 0,
        "SPLIT_MEDIAN": count(middle_price) == 2,
    }
    return (
        picking.apply_level_filters(levels, eligible)
        .groupBy(*SECURITY_DAY)
        .agg(
            first_matching_label(reasons).alias("reason"),
            F.sum("quotes").alias("quote_count"),
            F.min(middle_price).alias("lower_price"),
            F.max(middle_price).alias("upper_price"),
        )
        .filter(col("reason").isNotNull())
    )


def threshold_sweep(
    eligible: DataFrame, index: AliasIndex, rules: ColorRules, thresholds: Sequence[int]
) -> DataFrame:
    """Count daily picks per confidence threshold, and those gained, lost or repriced relative to the baseline.

    The baseline is ``rules.min_confidence``. All thresholds are evaluated in a single pass over the quotes.
    """
    keys = [*SECURITY_DAY, "min_confidence"]
    threshold = explode(lit(sorted({*thresholds, rules.min_confidence})))
    candidates = picking.with_ranking_columns(
        index.hits(eligible).withColumn("min_confidence", threshold),
        rules,
        "min_confidence",
    )
    price, baseline = col("price"), col("usual")
    baseline_price = F.max(when(col("min_confidence") == rules.min_confidence, price))
    daily_picks = (
        picking.apply_level_filters(
            picking.aggregate_price_levels(candidates, keys=keys), eligible, keys
        )
        .groupBy(*keys)
        .agg(_picked_price())
        .withColumn("usual", baseline_price.over(Window.partitionBy(*SECURITY_DAY)))
    )
    all_thresholds = eligible.sparkSession.range(1).select(
        explode(lit(list(thresholds))).alias("min_confidence")
    )
    return (
        daily_picks.filter(col("min_confidence").isin(*thresholds))
        .unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("min_confidence")
        .agg(
            count(price).alias("picked_days"),
            count_if(price.isNotNull() & baseline.isNull()).alias("gained_days"),
            count_if(price.isNull() & baseline.isNotNull()).alias("lost_days"),
            count_if(price != baseline).alias("repriced_days"),
        )
    )


def contributor_scorecard(
    eligible: DataFrame, index: AliasIndex, rules: ColorRules
) -> DataFrame:
    """Return each dealer's sent, matched and picked quote counts and median price gap to other dealers' picks."""
    columns = [
        *SECURITY_DAY,
        *RANKING_COLUMNS,
        "price",
        "quote_id",
        "quote_time",
        "contributor",
        "copies",
    ]
    matched = materialize(
        index.match(picking.with_ranking_columns(eligible, rules)).select(columns)
    )
    picks = picking.select_earliest_quote(
        picking.apply_level_filters(
            picking.aggregate_price_levels(matched, ["contributor"]), matched
        )
    )
    picks = materialize(
        picks.selectExpr(
            *SECURITY_DAY, "contributor AS picked_from", "price AS picked_price"
        )
    )
    price_gaps = (
        salted_join(matched, picks, SECURITY_DAY, "inner", spread_by="quote_id")
        .filter("contributor <> picked_from")
        .selectExpr("contributor", "abs(price - picked_price) AS gap")
    )
    metrics = [
        eligible.groupBy("contributor").agg(count("*").alias("quote_count")),
        matched.groupBy("contributor").agg(
            count_distinct("quote_id").alias("matched_count")
        ),
        picks.groupBy(col("picked_from").alias("contributor")).agg(
            count("*").alias("picked_count")
        ),
        exact_quantiles(
            price_gaps,
            ["contributor"],
            "gap",
            {"median_gap": 0.5},
            count="compared_count",
        ),
    ]
    joined = reduce(
        lambda left, right: left.join(right, "contributor", "left"), metrics
    )
    return joined.fillna(0, ["matched_count", "picked_count", "compared_count"])


def color_coverage(
    eligible: DataFrame,
    index: AliasIndex,
    universe: DataFrame,
    attributes: DataFrame,
    rules: ColorRules,
) -> DataFrame:
    """Count securities with a quote, a pick and an accepted pick, per sector and for each day with any quotes."""
    levels = picking.aggregate_price_levels(
        picking.with_ranking_columns(index.hits(eligible), rules)
    )
    quoted = (
        picking.apply_level_filters(levels, eligible)
        .groupBy(*SECURITY_DAY)
        .agg(_picked_price())
    )
    is_accepted = (
        col("price").isNotNull() & col("in_currency") & (col("passing_days") > 0)
    )
    count_exprs = {
        "quoted_count": count("*"),
        "picked_count": count("price"),
        "accepted_count": count_if(is_accepted),
    }
    sector_counts = (
        join_sectors(flag_outliers(quoted, attributes, rules), universe)
        .groupBy("sector", "quote_date")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        universe.groupBy("sector")
        .agg(count_distinct("sec_id").alias("universe_count"))
        .withColumn(
            "quote_date", explode_days(collect_distinct_days(eligible, "quote_date"))
        )
        .join(sector_counts, ["sector", "quote_date"], "left")
        .fillna(0, list(count_exprs))
        .withColumn("coverage", col("accepted_count") / col("universe_count"))
    )


def color_age(
    universe: DataFrame, history: DataFrame, pricing_date: date, recent_days: int = 7
) -> DataFrame:
    """Return each universe sec_id's history row count and the age of its latest quote as of the pricing date."""
    known_quote_date = when(col("quote_date") <= pricing_date, col("quote_date"))
    history_stats = history.groupBy("sec_id").agg(
        count("*").alias("history_rows"),
        F.max(known_quote_date).alias("last_quote_date"),
    )
    age = datediff(lit(pricing_date), "last_quote_date")
    freshness = first_matching_label(
        {"NONE": age.isNull(), "RECENT": age < recent_days}, "OLD"
    )
    return (
        universe.select("sec_id")
        .distinct()
        .join(history_stats, "sec_id", "left")
        .fillna({"history_rows": 0})
        .withColumns({"age_days": age, "freshness": freshness})
    )
