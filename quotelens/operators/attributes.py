"""Pivot the attribute store (one row per security and field) into a wide table with one row per security."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, map_from_entries, struct, when

from quotelens.sources.catalog import collect_configuration_rows

# Maps each value type to its column in the attribute store.
VALUE_COLUMNS = {
    "Float": "float_value",
    "Integer": "integer_value",
    "String": "string_value",
}

# Up to this many fields, one conditional aggregate per field is cheaper than a second shuffle.
_NARROW_FIELDS = 24


@dataclass(frozen=True)
class AttributeField:
    """A stored field, its value type, and its column name in the wide table."""

    field_name: str
    value_type: str
    output_name: str

    def __post_init__(self) -> None:
        if self.value_type not in VALUE_COLUMNS:
            raise ValueError(
                f"field {self.field_name} has the unknown value type {self.value_type!r}"
            )

    def value(self) -> Column:
        """Return a column with the typed value on this field's attribute rows and null on all others."""
        return when(
            col("field_name") == self.field_name, col(VALUE_COLUMNS[self.value_type])
        )


def read_attribute_fields(attribute_fields: DataFrame) -> list[AttributeField]:
    """Read the field definitions from an ``attribute_fields`` table, sorted by output name."""
    fields = (
        AttributeField(**row.asDict())
        for row in collect_configuration_rows(attribute_fields)
    )
    return sorted(fields, key=lambda field: field.output_name)


def filter_attribute_rows(
    attributes: DataFrame, fields: Sequence[AttributeField]
) -> DataFrame:
    """Filter attribute rows to the given fields. This enables predicate pushdown, which a pivot alone does not."""
    return attributes.filter(
        col("field_name").isin([field.field_name for field in fields])
    )


def _pivot_via_map(
    attributes: DataFrame, fields: Sequence[AttributeField]
) -> DataFrame:
    """Pivot by collecting each security's maximum values into a map with at most one entry per requested field."""
    field_name = col("field_name")
    requested_field = when(
        field_name.isin([field.field_name for field in fields]), field_name
    ).alias("field_name")
    max_values = struct(
        *(F.max(column).alias(column) for column in VALUE_COLUMNS.values())
    )
    values_by_field = map_from_entries(
        collect_list(when(field_name.isNotNull(), struct(field_name, "greatest")))
    )
    cells = col("cells")
    columns = (
        cells[field.field_name][VALUE_COLUMNS[field.value_type]].alias(
            field.output_name
        )
        for field in fields
    )
    return (
        attributes.groupBy("sec_id", requested_field)
        .agg(max_values.alias("greatest"))
        .groupBy("sec_id")
        .agg(values_by_field.alias("cells"))
        .select("sec_id", *columns)
    )


def pivot_attributes(
    attributes: DataFrame, fields: Sequence[AttributeField]
) -> DataFrame:
    """Pivot to one row per sec_id, regardless of id type, with a typed column per field. Supports batch and streaming.

    If a field has multiple values, the maximum is used. The field_type column of the input is ignored.
    """
    if not fields:
        return attributes.select("sec_id").distinct()
    if len(fields) > _NARROW_FIELDS and not attributes.isStreaming:
        return _pivot_via_map(attributes, fields)
    return attributes.groupBy("sec_id").agg(
        *(F.max(field.value()).alias(field.output_name) for field in fields)
    )


def with_pivoted_attributes(
    df: DataFrame, attributes: DataFrame, fields: Sequence[AttributeField]
) -> DataFrame:
    """Left join the pivoted fields on sec_id, leaving nulls where a security has no value."""
    return df.join(
        pivot_attributes(filter_attribute_rows(attributes, fields), fields),
        "sec_id",
        "left",
    )
