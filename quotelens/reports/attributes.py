"""Data quality reports on values that the attribute pivot drops and conflicts that it silently resolves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from quotelens.functions.text import first_matching_label
from quotelens.operators.attributes import (
    VALUE_COLUMNS,
    AttributeField,
    filter_attribute_rows,
)


def _declared_value_type(fields: Sequence[AttributeField]) -> Column:
    """Return the declared value type of a row's field, or null if the field is not in ``fields``."""
    names_by_type = {
        value_type: [
            field.field_name for field in fields if field.value_type == value_type
        ]
        for value_type in VALUE_COLUMNS
    }
    return first_matching_label(
        {
            value_type: col("field_name").isin(names)
            for value_type, names in names_by_type.items()
        }
    )


def _expected_values() -> dict[str, Column]:
    """Return the three value columns, nulling those that do not match the row's ``value_type``."""
    return {
        name: when(col("value_type") == value_type, col(name))
        for value_type, name in VALUE_COLUMNS.items()
    }


def attribute_coverage(
    attributes: DataFrame, fields: Sequence[AttributeField]
) -> DataFrame:
    """For each configured or stored field, count rows that are usable, use the wrong column or have the wrong type."""
    is_usable = greatest(*(value.isNotNull() for value in _expected_values().values()))
    has_value = greatest(*(col(name).isNotNull() for name in VALUE_COLUMNS.values()))
    checks = {
        "usable_rows": is_usable,
        "misplaced_rows": has_value & ~is_usable,
        "mistyped_rows": ~col("field_type").eqNullSafe(col("value_type")),
    }
    per_security = (
        attributes.withColumn("value_type", _declared_value_type(fields))
        .groupBy("field_name", "sec_id")
        .agg(
            count("*").alias("row_count"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
    )
    field_names = lit([field.field_name for field in fields]).cast("array<string>")
    configured_fields = attributes.sparkSession.range(1).select(
        explode(field_names).alias("field_name"), lit(True).alias("listed")
    )
    is_configured = count("listed") > 0

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    return (
        per_security.unionByName(configured_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            is_configured.alias("listed"),
            sum_or_zero("row_count").alias("row_count"),
            count("sec_id").alias("security_count"),
            *(when(is_configured, sum_or_zero(name)).alias(name) for name in checks),
        )
    )


def attribute_conflicts(
    attributes: DataFrame, fields: Sequence[AttributeField]
) -> DataFrame:
    """Find configured fields with multiple distinct values for a sec_id, and report the minimum and maximum."""
    numeric_value = coalesce("float_value", col("integer_value").cast("double"))
    return (
        filter_attribute_rows(attributes, fields)
        .withColumn("value_type", _declared_value_type(fields))
        .withColumns(_expected_values())
        .dropna("all", subset=list(VALUE_COLUMNS.values()))
        .select("sec_id", "field_name", *VALUE_COLUMNS.values())
        .distinct()
        .groupBy("sec_id", "field_name")
        .agg(
            count("*").alias("value_count"),
            F.min(numeric_value).alias("low_number"),
            F.max(numeric_value).alias("high_number"),
            F.min("string_value").alias("low_text"),
            F.max("string_value").alias("high_text"),
        )
        .filter(col("value_count") > 1)
    )
