"""Column expressions for tickers, identifiers and labels."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    left,
    length,
    lit,
    regexp_extract,
    repeat,
    rpad,
    sha2,
    split,
    struct,
    substr,
    substring,
    to_json,
    translate,
    trim,
    unhex,
    when,
)
from pyspark.sql.types import DoubleType, StructType

TICKER_PARTS = ("shelf", "series", "tranche_class")

# Matches a ticker such as "ABC 2019-1 A-R". Anchored with \z because $ would accept a trailing newline.
_TICKER_REGEX = r"\A[A-Za-z0-9]+ [A-Za-z0-9-]+ [A-Za-z0-9-]+\z"


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null, so that two blanks never compare equal."""
    return when(text != "", text)


def is_ticker(text: Column) -> Column:
    """Check whether the entire string is a shelf, a series and a class separated by single spaces."""
    return text.rlike(_TICKER_REGEX)


def split_ticker(text: Column) -> list[Column]:
    """Split a ticker into shelf, series and tranche_class columns. All three are null for an invalid ticker."""
    tokens = when(is_ticker(text), split(text, " "))
    return [tokens[index].alias(name) for index, name in enumerate(TICKER_PARTS)]


def join_ticker() -> Column:
    """Concatenate the ticker columns with spaces. Nulls become empty strings, so an all-null ticker is two spaces."""
    return concat_ws(" ", *(coalesce(name, lit("")) for name in TICKER_PARTS))


def normalize_identifier(text: Column) -> Column:
    """Trim spaces and uppercase ASCII letters. Returns null if the result is empty."""
    return blank_to_null(
        translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)
    )


def parse_tier_number(text: Column) -> Column:
    """Parse the last character of a manager tier as a number, so "Tier 12" gives 2. Returns null for a non-digit."""
    last_char = substring(text, -1, 1)
    return when(last_char.between("0", "9"), last_char.try_cast("double"))


def format_plain_number(number: Column) -> Column:
    """Format a double at full precision without scientific notation."""
    text = number.cast("string")
    scientific_regex = r"^(-?)(\d)\.(\d*?)0?E(-?\d+)$"
    sign, first_digit, fraction, exponent_text = (
        regexp_extract(text, scientific_regex, group) for group in range(1, 5)
    )
    exponent = exponent_text.try_cast("int")
    small_text = concat(
        sign, lit("0."), repeat(lit("0"), -exponent - 1), first_digit, fraction
    )
    padded = rpad(fraction, greatest(length(fraction), exponent + 1), "0")
    large_text = concat(
        sign,
        first_digit,
        left(padded, exponent),
        lit("."),
        substr(padded, exponent + 1),
    )
    return (
        when(exponent < 0, small_text).when(exponent >= 0, large_text).otherwise(text)
    )


def map_values(
    value: Column, mapping: Mapping[str, int], default: int | None = None
) -> Column:
    """Look up ``value`` in a small mapping, returning ``default`` for null and unmapped values."""
    return coalesce(
        *(when(value == key, result) for key, result in mapping.items()),
        lit(default).cast("int"),
    )


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true."""
    return coalesce(
        *(when(condition, label) for label, condition in cases.items()), lit(otherwise)
    )


def row_fingerprint(schema: StructType) -> Column:
    """Compute a SHA-256 row hash that matches only for rows that are null-safe equal in every column."""
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    values = (
        (
            (col(field.name) + 0.0).alias(field.name)
            if field.dataType == DoubleType()
            else field.name
        )
        for field in schema
    )
    row_json = to_json(
        struct(*values), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return unhex(sha2(row_json, 256))
