"""Comparables that support a suggested margin: the recently quoted securities most similar to each sheet row."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, lit, stddev_pop

from quotelens.models.features import INPUTS, LABEL, training_rows
from quotelens.models.neighbours import find_nearest_peers
from quotelens.operators.ordering import top_n_per_group
from quotelens.settings import ModelRules

# The features that are not derived from others.
SIMILARITY_FEATURES = (*INPUTS, "rev")


def standardize_features(df: DataFrame) -> list[Column]:
    """Divide each of the ``SIMILARITY_FEATURES`` by its population standard deviation, omitting constant features.

    Values are first scaled by a power of two, which is exact and prevents overflow when squaring huge mistyped values.
    """
    bounds = df.agg(
        *(array(F.min(name), F.max(name)) for name in SIMILARITY_FEATURES)
    ).first()
    scaled_cols = [
        F.col(name) / math.ldexp(0.5, math.frexp(max(-low, high))[1])
        for name, (low, high) in zip(SIMILARITY_FEATURES, bounds)
        if low != high
    ]
    if not scaled_cols:
        return [lit(0.0)]
    return [
        col / stddev
        for col, stddev in zip(
            scaled_cols, df.agg(*map(stddev_pop, scaled_cols)).first()
        )
    ]


def find_comparables(
    features: DataFrame, pricing_date: date, rules: ModelRules
) -> DataFrame:
    """Return the ``rules.comparables`` nearest other securities and their margins for each sheet row.

    Only rows with finite ``SIMILARITY_FEATURES`` are used. Each candidate security is represented by its latest training
    row, ordered by quote_date and then sheet_row. Distance is Euclidean over the output of ``standardize_features``.
    The result is empty if there are no training rows.
    """
    targets = features.filter(
        " AND ".join(
            f"abs({name}) < double('Infinity')" for name in SIMILARITY_FEATURES
        )
    )
    candidates = training_rows(targets, pricing_date, rules).dropna(subset="sec_id")
    peers = top_n_per_group(
        candidates, ["sec_id"], [desc("quote_date"), desc("sheet_row")]
    )
    return find_nearest_peers(
        targets, peers, standardize_features(targets), rules.comparables, [LABEL]
    ).selectExpr(
        "sheet_row",
        "peer_rank",
        "sec_id",
        "peer.sheet_row AS peer_row",
        "peer.sec_id AS peer_sec_id",
        f"peer.{LABEL} AS peer_dm",
        "distance",
    )
