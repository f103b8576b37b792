"""As-of rate lookup for each security's floating-rate index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.operators.attributes import (
    AttributeField,
    pivot_attributes,
    filter_attribute_rows,
)
from quotelens.operators.joins import as_of_join, salted_join
from quotelens.session import materialize

_INDEX_FIELDS = [AttributeField("FloaterIndex", "String", "index_name")]


def with_index_rate(
    df: DataFrame, attributes: DataFrame, rates: DataFrame, default_index: str
) -> DataFrame:
    """Set ``index_name`` to the security's floating-rate index, and ``index_rate`` to its rate as of market_date.

    Holidays and null rates are forward-filled from the last known rate. If a day has several rates, the highest is
    used. The rate is null if the row has no market_date or its index has no rate on or before that date.
    """
    indexes = pivot_attributes(
        filter_attribute_rows(attributes, _INDEX_FIELDS), _INDEX_FIELDS
    )
    with_index = salted_join(
        df.drop("index_name", "index_rate"),
        indexes,
        ["sec_id"],
        "left",
        spread_by="wal",
    )
    with_index = materialize(with_index.fillna({"index_name": default_index}))
    join_keys = ["index_name", "market_date"]
    daily_rates = (
        rates.dropna()
        .groupBy("index_name", "rate_date")
        .agg(F.max("index_rate").alias("index_rate"))
    )
    days = with_index.select(join_keys).dropna().distinct()
    as_of_rates = as_of_join(
        days, daily_rates, "market_date", "rate_date", same_day=True, key="index_name"
    )
    joined = salted_join(with_index, as_of_rates, join_keys, "left", spread_by="sec_id")
    return joined.select(*dict.fromkeys([*df.columns, "index_name", "index_rate"]))
