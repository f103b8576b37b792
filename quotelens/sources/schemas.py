"""Input table schemas. Columns marked ``required`` are non-nullable and are read as is."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()


def _schema(required: Collection[str] = (), **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


SCHEMAS = {
    "dealer_quotes": _schema(
        quote_id=_LONG,
        message_id=_TEXT,
        contributor=_TEXT,
        quote_owner=_TEXT,
        price_bid=_DOUBLE,
        price_ask=_DOUBLE,
        spread_bid=_DOUBLE,
        spread_ask=_DOUBLE,
        benchmark_index=_TEXT,
        wal=_DOUBLE,
        price_level=_TEXT,
        confidence=_INT,
        cusip=_TEXT,
        isin=_TEXT,
        shelf=_TEXT,
        series=_TEXT,
        tranche_class=_TEXT,
        bias=_TEXT,
        quote_time=TimestampNTZType(),
        required={"quote_id"},
    ),
    "securities": _schema(
        sec_id=_TEXT,
        sec_id_type=_TEXT,
        sec_type=_TEXT,
        sector=_TEXT,
        status=_TEXT,
        required={"sec_id", "sec_id_type"},
    ),
    "security_attributes": _schema(
        sec_id=_TEXT,
        sec_id_type=_TEXT,
        field_name=_TEXT,
        field_type=_TEXT,
        string_value=_TEXT,
        integer_value=_LONG,
        float_value=_DOUBLE,
        required={"sec_id", "sec_id_type", "field_name"},
    ),
    "id_mappings": _schema(orig_id=_TEXT, alias_id=_TEXT, alias_type=_TEXT),
    "bond_info": _schema(cusip=_TEXT, isin=_TEXT, required={"cusip"}),
    "instrument_ids": _schema(
        id_set=_LONG,
        id_type=_TEXT,
        id_value=_TEXT,
        validated=_TEXT,
        required={"id_set", "id_type"},
    ),
    "prices": _schema(
        sec_id=_TEXT,
        sec_id_type=_TEXT,
        market_date=_DATE,
        batch=_TEXT,
        price_bid=_DOUBLE,
        price_ask=_DOUBLE,
        wal=_DOUBLE,
        required={"sec_id", "sec_id_type", "market_date"},
    ),
    "color_history": _schema(
        row_no=_LONG,
        sec_id=_TEXT,
        message_id=_TEXT,
        quote_date=_DATE,
        run_date=_DATE,
        comment_text=_TEXT,
        ticker=_TEXT,
        bid=_DOUBLE,
        ask=_DOUBLE,
        px=_DOUBLE,
        bias=_TEXT,
        source_name=_TEXT,
        bias_rank=_INT,
        required={"row_no"},
    ),
    "history_lines": _schema(
        line_id=_LONG,
        file_name=_TEXT,
        line_no=_INT,
        date_style=_TEXT,
        line_text=_TEXT,
        required={"line_id", "file_name", "line_no", "date_style", "line_text"},
    ),
    "analyst_sheet": _schema(
        sheet_row=_LONG,
        sec_id=_TEXT,
        sector=_TEXT,
        market_date=_DATE,
        quote_date=_DATE,
        bias=_TEXT,
        new_dm=_DOUBLE,
        wal=_DOUBLE,
        floater_margin=_DOUBLE,
        market_value_oc=_DOUBLE,
        manager_tier=_TEXT,
        reinv_end_year=_LONG,
        required={"sheet_row"},
    ),
    "index_rates": _schema(
        index_name=_TEXT,
        rate_date=_DATE,
        index_rate=_DOUBLE,
        required={"index_name", "rate_date"},
    ),
    "attribute_fields": _schema(
        field_name=_TEXT,
        value_type=_TEXT,
        output_name=_TEXT,
        required={"field_name", "value_type", "output_name"},
    ),
    "field_dictionary": _schema(
        display_name=_TEXT,
        output_name=_TEXT,
        formula=_TEXT,
        sheet_position=_INT,
        required={"display_name", "output_name"},
    ),
}
