"""Tests for the attribute pivot, the field dictionary and the pricing sheet."""

import pytest

from quotelens import Desk
from quotelens.operators.attributes import VALUE_COLUMNS, pivot_attributes
from quotelens.queries import STANDARD, sheets
from tests.support import assert_same_rows, run_sql, values
from tests.tables import make_attribute


def dictionary(**formulas):
    return [
        {
            "display_name": name.title(),
            "output_name": name,
            "formula": formula,
            "sheet_position": position,
        }
        for position, (name, formula) in enumerate(formulas.items())
    ]


def test_pivot_takes_max_value_and_compares_strings_lexicographically(make_desk):
    rows = [
        make_attribute("DealName", "9"),
        make_attribute("DealName", "10"),
        make_attribute("Vintage", 9),
        make_attribute("Vintage", 10),
    ]
    desk = make_desk(security_attributes=[*rows, make_attribute("Coupon", "5.5")])
    fields = desk.fields_named(["deal_name", "vintage", "coupon"])
    assert values(pivot_attributes(desk.tables["security_attributes"], fields)) == [
        ("A", "9", 10, None)
    ]


def test_full_pivot_matches_per_field_sql_aggregates(spark, data_root, odd_dir):
    for data_dir in (str(data_root / "sf0.001"), odd_dir):
        agg_exprs = []
        for field in Desk.open(spark, data_dir, STANDARD).fields:
            value_column = VALUE_COLUMNS[field.value_type]
            missing_value = "nan" if field.value_type == "Float" else ""
            condition = f"field_name = '{field.field_name}' AND {value_column}::VARCHAR <> '{missing_value}'"
            agg_exprs.append(
                f"max({value_column}) FILTER ({condition}) AS {field.output_name}"
            )
        expected = run_sql(
            data_dir,
            f"SELECT sec_id, {', '.join(agg_exprs)} FROM security_attributes GROUP BY sec_id",
        )
        assert_same_rows(sheets.attribute_pivot(spark, data_dir), expected)
