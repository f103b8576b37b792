"""Builders for test input tables. All data is synthetic."""

import itertools
import random
import shutil
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quotelens.sources.catalog import conform_to_schema
from quotelens.sources.schemas import SCHEMAS

NAN = float("nan")

_CONFIG_TABLES = ("attribute_fields", "field_dictionary")
_ids = itertools.count(1)


def january_date(day):
    """Return a date in January 2024."""
    return date(2024, 1, day)


def at(day, hour=12, minute=0, second=0):
    """Return a timestamp in January 2024."""
    return datetime(2024, 1, day, hour, minute, second)


def make_quote(price=100.0, **overrides):
    """Build a high-confidence bid for CUSIP "A" at noon on January 30, with an auto-incrementing ID."""
    defaults = {
        "contributor": "DLR5",
        "quote_owner": "DESK",
        "confidence": 9,
        "cusip": "A",
        "bias": "BID",
    }
    return {
        "quote_id": next(_ids),
        "price_bid": price,
        "quote_time": at(30),
        **defaults,
        **overrides,
    }


def make_color_history_row(run_day, px=100.0, **overrides):
    """Build a color history row for security "A", with an auto-incrementing row number."""
    run_date = run_day and january_date(run_day)
    defaults = {
        "sec_id": "A",
        "run_date": run_date,
        "quote_date": run_date,
        "bias": "BID",
        "bias_rank": 3,
    }
    return {"row_no": next(_ids), "px": px, **defaults, **overrides}


def security(sec_id="A", **overrides):
    """Build a security row for an approved mezzanine tranche."""
    defaults = {
        "sec_id_type": "CUSIP",
        "sec_type": "CLO",
        "sector": "2.0_Mezz",
        "status": "Approved",
    }
    return {"sec_id": sec_id, **defaults, **overrides}


def make_attribute(field_name, value, sec_id="A"):
    """Build a valid attribute row, inferring the field type from ``value``."""
    field_type = {str: "String", int: "Integer", float: "Float"}[type(value)]
    key = {"sec_id": sec_id, "sec_id_type": "CUSIP", "field_name": field_name}
    return {**key, "field_type": field_type, f"{field_type.lower()}_value": value}


def make_desk_price(bid=98.0, **overrides):
    """Build an end-of-day price for security "A" on January 30, with a one-point bid-ask spread."""
    defaults = {
        "sec_id": "A",
        "sec_id_type": "CUSIP",
        "market_date": january_date(30),
        "batch": "EOD",
        "wal": 4.0,
    }
    return {"price_bid": bid, "price_ask": bid + 1, **defaults, **overrides}


def create_arrow_table(table_name, rows):
    """Create an Arrow table from dict rows using the input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def create_input_df(spark, table_name, rows):
    """Create a DataFrame conformed to the input table's schema, as the catalog does for operators."""
    return conform_to_schema(
        spark.createDataFrame(
            create_arrow_table(table_name, rows), SCHEMAS[table_name]
        ),
        table_name,
    )


def write_tables(output_dir, data_root, **tables):
    """Write all input tables as Parquet. Omitted tables are empty, except config tables, which use the defaults."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        if name in _CONFIG_TABLES and name not in tables:
            shutil.copyfile(
                data_root / "sf0.001" / f"{name}.parquet",
                output_dir / f"{name}.parquet",
            )
        else:
            pq.write_table(
                create_arrow_table(name, tables.get(name, [])),
                output_dir / f"{name}.parquet",
            )
    return str(output_dir)


def generate_edge_case_tables(seed):
    """Generate random low-cardinality tables so that ties, duplicates, cycles, blanks and conflicts are common."""
    rng = random.Random(seed)
    sec_ids = [f"S{index}" for index in range(24)] + ["\uff33", "\U0001d412"]
    all_ids = sec_ids + [f"X{index}" for index in range(14)]
    raw_ids = all_ids + ["S0"] * 15 + ["s1", " S2 ", " ", "ß", "unknown"]
    prices = [99.0, 99.5, 99.5, 99.5, 100.0, 10.0, 105.0, 0.0, 5.0, 250.0, NAN, None]
    quote_types = [
        "TRADE",
        "TRADE CONFIRM",
        "BWIC COVER",
        "BID",
        "MARKET",
        "BUYER",
        "BWIC REO",
        "BWIC TALK",
        "BWIC",
        "OFFER",
    ]
    biases = [*quote_types, "VALUATION", "COLOR", "bid", "OFFER ", "", None]
    offsets = [timedelta(hours=hour) for hour in (0, 1, 3, 10, 12, 14, 23)] + [
        timedelta(hours=5, microseconds=1)
    ]
    timestamps = [
        at(day, 0) + offset
        for day in (16, 22, 26, 27, 29, 30, 31)
        for offset in offsets
    ]
    comments = [
        'said "low 90s", then left',
        " padded ",
        "two\r\nlines\n",
        "lone\rreturn",
        "C:\\desk\\",
        "€",
        "",
        None,
    ]

    def generate_rows(count, index_column=None, **choices):
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        rows += rng.sample(rows, count // 10)
        rng.shuffle(rows)
        return (
            [{**row, index_column: index} for index, row in enumerate(rows)]
            if index_column
            else rows
        )

    def generate_attributes(field_name, field_type, count=30, **overrides):
        defaults = {
            "string_value": ["text", "", None],
            "integer_value": [7, None],
            "float_value": [1.5, NAN, None],
        }
        key = {
            "sec_id": sec_ids,
            "sec_id_type": ["CUSIP"] * 8 + ["ISIN"],
            "field_name": [field_name],
        }
        return generate_rows(
            count,
            **key,
            field_type=[field_type] * 9 + ["Float", ""],
            **{**defaults, **overrides},
        )

    sectors = ["2.0_Mezz"] * 8 + [
        "2.0_Senior",
        "1.0_Mezz",
        "Equity",
        "Equity",
        "CDO",
        "",
        None,
    ]
    keys = (
        [(sec_id, "CUSIP") for sec_id in sec_ids]
        + [(sec_id, "ISIN") for sec_id in sec_ids[2::5]]
        + [("S3", "INTERNAL")]
    )
    statuses = ["Approved"] * 12 + ["approved", None]
    security_master = [
        security(
            sec_id,
            sec_id_type=id_type,
            sector=rng.choice(sectors),
            status=rng.choice(statuses),
        )
        for sec_id, id_type in keys
    ]
    tickers = [
        f"{shelf} {series} A" for shelf in "PQRST" for series in ("1", "2-B")
    ] + ["P 1", "P 1 A\n", "p 1 a", ""]
    return {
        "securities": [security("S0"), *security_master[1:]],
        "security_attributes": [
            make_attribute("Currency", "USD", "S0"),
            *generate_attributes(
                "Currency", "String", 70, string_value=["USD"] * 6 + ["EUR", "usd", ""]
            ),
            *generate_attributes("MkTicker", "String", string_value=tickers),
            *generate_attributes(
                "OriginalBestRatingScore", "Integer", integer_value=[3, 100, -1, None]
            ),
            *generate_attributes(
                "CollateralManager",
                "String",
                string_value=["9", "10", "ALL", "UNKNOWN", ""],
            ),
            *generate_attributes(
                "CurrentSPRating", "String", string_value=["AA", "ALL", ""]
            ),
            *generate_attributes(
                "CurrentTrancheBalance", "Float", float_value=[1e6, 4e6, 0.0, -1.0, NAN]
            ),
            *generate_attributes("FloaterMargin", "Float"),
            *generate_attributes("ReinvEndDate", "Integer"),
            *generate_attributes("Unlisted", "String"),
        ],
        "id_mappings": generate_rows(
            42,
            orig_id=[*all_ids, "", None],
            alias_id=[*all_ids, "", None],
            alias_type=["CUSIP", "ISIN", "OTHER", "", None],
        ),
        "bond_info": generate_rows(20, cusip=all_ids, isin=[*all_ids, "", None]),
        "instrument_ids": [
            *generate_rows(
                40,
                id_set=range(15),
                id_type=["CUSIP", "ISIN", "CINS"],
                id_value=[*sec_ids, ""],
                validated="YYYNy",
            ),
            *generate_rows(
                25,
                id_set=range(15),
                id_type=["TICKER"],
                id_value=tickers,
                validated="YYYYN",
            ),
        ],
        "dealer_quotes": generate_rows(
            1200,
            "quote_id",
            message_id=["24000000000000000001", "24000000000000000002", ""],
            contributor=[
                "DLR1",
                "DLR2",
                "DLR3",
                "DLR3",
                "DLR4",
                "dlr1",
                "DLR9",
                "UNKNOWN",
                "",
            ],
            quote_owner=["DESK"] * 12 + ["DEMO", "demo", "", None],
            price_bid=prices,
            price_ask=prices,
            spread_bid=[150.0, 200.5, 410.0, NAN, None],
            wal=[0.0, 0.5, 3.9, 10.0, 44.0, -1.0, NAN],
            price_level=["99h", "", "x" * 3000],
            confidence=[5, 6, 7, 7, 7, 8, 10, None],
            cusip=raw_ids + [None, ""] * 10,
            isin=raw_ids + [None, ""] * 60,
            shelf=[*"PQRSp", "P 1"] + [None, ""] * 6,
            series=["1", "2-B", "1 A", None],
            tranche_class=["A", "A", "a", ""],
            bias=biases,
            quote_time=[*timestamps, None],
        ),
        "prices": generate_rows(
            900,
            sec_id=sec_ids,
            sec_id_type=["CUSIP"] * 8 + ["ISIN"],
            market_date=[
                january_date(day) for day in (15, 16, 17, 22, 25, 26, 29, 30, 30, 31)
            ],
            batch=["EOD"] * 5 + ["MID", "MID", "eod", ""],
            price_bid=[99.0] * 12 + [96.5, 101.0, NAN, None],
            price_ask=[100.0] * 12 + [98.0, None],
            wal=[2.5, NAN],
        ),
        "color_history": generate_rows(
            220,
            "row_no",
            sec_id=sec_ids + ["S0"] * 12 + ["s1", "", None],
            message_id=["23000000000000000001", "2.3E+19", ""],
            quote_date=[
                january_date(20),
                january_date(23),
                january_date(24),
                january_date(31),
                None,
            ],
            run_date=[
                january_date(26),
                january_date(27),
                january_date(27),
                january_date(30),
                january_date(30),
                january_date(31),
                None,
            ],
            comment_text=comments,
            ticker=["  ", "P 1 A", ""],
            px=[99.5] * 4 + [100.0, NAN],
            bias=["BID", "OFFER", ""],
            source_name=["DLR3", ""],
            bias_rank=[1, 1, 1, 3, None],
        ),
        "analyst_sheet": generate_rows(
            200,
            "sheet_row",
            sec_id=[*sec_ids, "", None],
            sector=["2.0_Mezz", "2.0_Mezz", "Equity", "", None],
            market_date=[january_date(25), january_date(29), january_date(30), None],
            quote_date=[
                january_date(23),
                january_date(24),
                january_date(24),
                january_date(28),
                january_date(31),
                None,
            ],
            bias=[
                "BID",
                "BID",
                "MARKET",
                "TRADE CONFIRM",
                "BWIC COVER",
                "BWIC REO",
                "OFFER",
                "bid",
                None,
            ],
            new_dm=[120.0, 250.0, 400.0, 401.5, 9000.0, NAN, None],
            wal=[1.0, 2.5, 4.0, 6.25, NAN, None],
            floater_margin=[1.1, 2.0, 6.5, None],
            market_value_oc=[104.0, 111.5, 150.0, NAN],
            manager_tier=[
                "Tier 1",
                "Tier 3",
                "Tier 12",
                "Tier 2 ",
                "Tier \u0663",
                "Tier 1\n",
                "Unranked",
                "",
                None,
            ],
            reinv_end_year=[2015, 2024, 2027, None],
        ),
    }
