"""Pricing sheet columns, as selected and defined by the field dictionary."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from quotelens.operators.attributes import AttributeField
from quotelens.sources.catalog import collect_configuration_rows


class LayoutError(ValueError):
    """Raised when the field dictionary defines an invalid sheet layout."""


@dataclass(frozen=True)
class SheetField:
    """A column of the sheet. ``formula`` is a scalar SQL expression, or None for a field that the job computes."""

    display_name: str
    output_name: str
    formula: str | None


def read_layout(field_dictionary: DataFrame) -> list[SheetField]:
    """Return the dictionary fields that have a sheet_position, sorted by that position."""
    field_rows = collect_configuration_rows(
        field_dictionary.filter(col("sheet_position").isNotNull())
    )
    field_rows.sort(key=lambda row: (row.sheet_position, row.display_name))
    if not field_rows:
        raise LayoutError("the field dictionary gives no field a sheet_position")
    if len({row.output_name.lower() for row in field_rows}) < len(field_rows):
        raise LayoutError("two wanted fields have the same output_name")
    return [
        SheetField(row.display_name, row.output_name, row.formula) for row in field_rows
    ]


def find_referenced_attributes(
    layout: Sequence[SheetField], fields: Sequence[AttributeField]
) -> list[AttributeField]:
    """Return the attribute fields referenced by any formula; only these need to be read and pivoted."""
    formulas = " ".join(field.formula for field in layout if field.formula)
    return [
        field
        for field in fields
        if re.search(rf"(?i)(?<!\w){re.escape(field.output_name)}(?!\w)", formulas)
    ]


def _check_formulas(df: DataFrame, fields: Sequence[SheetField]) -> None:
    """Validate each formula by analysing it as a filter, which also rejects aggregates, windows and generators."""
    for field in fields:
        try:
            df.filter(expr(field.formula).isNull())
        except AnalysisException as error:
            raise LayoutError(
                f"field {field.display_name!r} has the invalid formula {field.formula!r}"
            ) from error


def build_sheet_columns(
    layout: Sequence[SheetField], df: DataFrame, computed: Mapping[str, Column]
) -> list[Column]:
    """Build the sheet columns from formulas over ``df``, using ``computed`` for fields without a formula.

    Raises ``LayoutError``, without running a job, if a formula is invalid or a field has no source.
    """
    missing = [
        field.display_name
        for field in layout
        if not field.formula and field.output_name not in computed
    ]
    if missing:
        raise LayoutError(
            f"these fields have no formula and are not computed: {', '.join(missing)}"
        )
    _check_formulas(df, [field for field in layout if field.formula])
    return [
        (expr(field.formula) if field.formula else computed[field.output_name]).alias(
            field.output_name
        )
        for field in layout
    ]
