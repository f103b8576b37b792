"""Tests for CSV history imports and CSV sheet exports. The malformed lines are synthetic."""

import csv
import io
import math
import random
import re
from dataclasses import replace
from datetime import date

import pytest
from quotelens.plans.loading import import_history
from quotelens.queries import color, sheets
from quotelens.sources.csv_files import (
    HISTORY_HEADER,
    as_history,
    export_csv,
    parse_history,
    read_lines,
    read_records,
)
from quotelens.sources.csv_records import split_records
from tests.support import assert_matches_sql, spark_settings, values
from tests.tables import (
    january_date,
    make_desk_price,
    generate_edge_case_tables,
    make_quote,
    write_tables,
)

HEADER = ",".join(HISTORY_HEADER)


def make_csv_line(
    message_id="24000000000000000001", comment="", run_day="1/2/2024", px="99.5"
):
    return f"{message_id},1/1/2024,,,{comment},  ,A,{run_day},1,1,0,1,{px},BID,DLR5,3"


def test_parse_history_reports_first_error_per_line(spark):
    expected_errors = {
        make_csv_line(): None,
        make_csv_line(run_day="", px='""'): None,
        make_csv_line(px="-3"): None,
        make_csv_line() + ",extra": "FIELDS",
        "too,short": "FIELDS",
        " ": "FIELDS",
        make_csv_line(comment='"unclosed'): "FIELDS",
        make_csv_line(comment='"closed" early'): "FIELDS",
        make_csv_line(comment='stray"quote'): "FIELDS",
        make_csv_line(run_day="2/30/2024", px="#N/A"): "DATE",
        make_csv_line(px="1e3"): "PRICE",
        make_csv_line(px=" 99"): "PRICE",
        make_csv_line(px="99."): "PRICE",
    }
    skipped_lines = ["", HEADER, '"MESSAGE_ID",short', "MESSAGE_ID"]
    lines_df = spark.createDataFrame(
        [("US", text) for text in [*expected_errors, *skipped_lines]],
        ["date_style", "line_text"],
    )
    parsed_df = parse_history(lines_df)
    assert dict(values(parsed_df, "line_text", "problem")) == expected_errors
    assert parsed_df.filter(
        "problem IS NOT NULL AND coalesce(message_id, sec_id, bias) IS NOT NULL"
    ).isEmpty()


def test_parse_history_preserves_comment_text(spark):
    long_comment = 'word "quoted", ' * 20_000
    comments = {
        '"a, ""b"""': 'a, "b"',
        " padded ": " padded ",
        '"C:\\"': "C:\\",
        '""""': '"',
        '""': None,
        "#é": "#é",
    }
    comments['"' + long_comment.replace('"', '""') + '"'] = long_comment
    rows = [(raw, "US", make_csv_line(comment=raw)) for raw in comments]
    parsed_df = parse_history(
        spark.createDataFrame(rows, ["raw", "date_style", "line_text"])
    )
    assert dict(values(parsed_df, "raw", "comment_text")) == comments


def test_history_row_order_is_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        "\n".join(
            [HEADER, "short", *(make_csv_line(px=str(px)) for px in range(1, 201))]
        )
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        history_df = as_history(parse_history(read_lines(spark, str(tmp_path), "US")))
    assert values(history_df, "row_no", "px") == [
        (row_no, row_no) for row_no in range(1, 201)
    ]


def test_pricing_sheet_uses_latest_color_across_overlapping_files(
    spark, make_desk, tmp_path
):
    records_by_file = {
        ("a.csv", "EU"): [
            ("30/1/2024", "#N/A"),
            ("30/1/2024", "97"),
            ("30/1/2024", "96"),
            ("2/1/2024", "95"),
        ],
        ("b.csv", "US"): [("1/3/2024", "93"), ("1/29/2024", "94"), ("1/30/2024", "92")],
    }
    lines = [
        {
            "file_name": file_name,
            "date_style": style,
            "line_no": line_no,
            "line_text": make_csv_line(run_day=run_day, px=px),
        }
        for (file_name, style), records in records_by_file.items()
        for line_no, (run_day, px) in enumerate(records, start=1)
    ]
    desk = make_desk(
        prices=[make_desk_price()],
        history_lines=[
            {**row, "line_id": line_id} for line_id, row in enumerate(lines[::-1])
        ],
    )
    sheet_df = sheets.pricing_sheet_from_csv(
        spark, str(tmp_path / "data"), desk.settings
    )
    assert values(sheet_df, "new_bid_price", "last_color", "last_date") == [
        (97, 94, january_date(29))
    ]
    assert values(
        desk.store.table("rejected_lines").read(), "file_name", "problem"
    ) == [("a.csv", "PRICE")]


@pytest.mark.parametrize("split", ["7", "1m"])
def test_quoted_newlines_are_preserved_and_unclosed_quote_rejects_one_line(
    spark, tmp_path, split
):
    records = [
        make_csv_line(comment='"two\r\nlines\n"'),
        make_csv_line(comment='"unclosed'),
        make_csv_line(),
        make_csv_line(comment='"a, b"'),
        "",
        "short",
    ]
    (tmp_path / "edited.csv").write_bytes(
        "\r\n".join([HEADER, *records]).encode("utf-8-sig")
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": split}):
        parsed_df = parse_history(read_records(spark, str(tmp_path), "US")).orderBy(
            "position"
        )
    assert [(row.comment_text, row.problem) for row in parsed_df.collect()] == [
        ("two\r\nlines\n", None),
        (None, "FIELDS"),
        (None, None),
        ("a, b", None),
        (None, "FIELDS"),
    ]


def test_split_records_matches_sequential_parse_across_input_splits(spark, tmp_path):
    field_pattern, rng, expected = (
        r'(?:"(?:[^"]|"")*"|[^",\r\n]*)',
        random.Random(4),
        [],
    )
    fragments = [
        "a",
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "\r",
        ',"',
        '",',
        '\n",a,"\n',
    ]
    fragments.append('\na,"' + "b,\n" * 30 + '",c\n')
    for file_index in range(3):
        text = "".join(rng.choices(fragments, [12] * (len(fragments) - 1) + [1], k=700))
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
        expected += filter(
            None,
            re.findall(
                rf"({field_pattern},{field_pattern},{field_pattern}|[^\r\n]*)(?:\r\n?|\n|\Z)",
                text,
            ),
        )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        records_df = split_records(spark, str(tmp_path), fields=3)
    actual = values(records_df.filter("line_text <> ''"), "position", "line_text")
    assert [text for _, text in actual] == expected and sum(
        "\n" in text for text in expected
    ) > 30
    assert len({position[:2] for position, _ in actual}) > 60


def test_pricing_sheet_is_unchanged_by_history_csv_round_trip(
    spark, data_root, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    lines = []
    newest_first = sorted(
        tables["color_history"],
        key=lambda row: row["run_date"] or date.min,
        reverse=True,
    )
    tables["color_history"] = [
        {**row, "row_no": row_no} for row_no, row in enumerate(newest_first)
    ]
    for row in tables["color_history"]:
        style, date_format = (
            ("EU", "%d/%m/%Y") if row["row_no"] < 100 else ("US", "%m/%d/%Y")
        )
        fields = {
            "MESSAGE_ID": row["message_id"],
            "Comments": row["comment_text"],
            "Cusip": row["sec_id"],
            "Date2": row["run_date"] and row["run_date"].strftime(date_format),
            "Px": None if math.isnan(row["px"]) else row["px"],
            "BIAS": row["bias"],
            "SOURCE": row["source_name"],
        }
        buffer = io.StringIO()
        csv.DictWriter(buffer, HISTORY_HEADER, lineterminator="").writerow(fields)
        line_metadata = {
            "line_id": row["row_no"],
            "line_no": row["row_no"],
            "file_name": f"{style}.csv",
        }
        lines.append(
            {**line_metadata, "date_style": style, "line_text": buffer.getvalue()}
        )
    data_dir = write_tables(tmp_path, data_root, **tables, history_lines=lines)
    assert_matches_sql(
        sheets.pricing_sheet_from_csv(spark, data_dir), data_dir, "pricing_sheet_job"
    )


def test_import_history_loads_both_date_styles_and_quarantines_malformed_lines(
    spark, store, tmp_path
):
    (tmp_path / "us").mkdir()
    (tmp_path / "us" / "desk a+b.csv").write_text(
        "\r\n".join([HEADER, make_csv_line("2.20000E+19"), "short", HEADER])
    )
    (tmp_path / "eu" / "london.csv").mkdir(parents=True)
    (tmp_path / "eu" / "london.csv" / "part-00000.csv").write_text(
        "\n".join([HEADER, make_csv_line(), make_csv_line(), ""])
    )
    lines_df = read_lines(spark, str(tmp_path / "us"), "US").union(
        read_lines(spark, str(tmp_path / "eu"), "EU")
    )
    import_history(lines_df, store)
    assert import_history(lines_df, store).count() == 4
    assert values(
        store.table("imported_history").read(), "file_name", "message_id", "run_date"
    ) == [
        ("desk a+b.csv", "2.20000E+19", january_date(2)),
        *[("london.csv", "24000000000000000001", date(2024, 2, 1))] * 2,
    ]
    assert values(store.table("rejected_lines").read()) == [
        ("desk a+b.csv", "short", "FIELDS")
    ]


def test_export_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        'a, "b"',
        '"',
        " padded ",
        "one\ntwo\r\nthree\r",
        "\r",
        "C:\\",
        '\\"',
        "#1",
        "€\U0001d412",
        "null",
        None,
    ]
    input_df = spark.createDataFrame(
        [(text, 0.1 + 0.2, january_date(5)) for text in texts],
        "text string, px double, day date",
    )
    exported_df = export_csv(
        input_df, str(tmp_path / "out"), ["Text, any", "Px.", "Day"], "EU"
    )
    assert values(exported_df, "text", "px") == values(input_df, "text", "px")
    assert set(values(exported_df, "day")) == {("05/01/2024",)}
    files = list((tmp_path / "out").glob("*.csv"))
    assert len(files) > 1 and all(
        file.read_bytes().startswith(b'"Text, any",Px.,Day\n') for file in files
    )


def test_export_csv_overwrites_only_previous_exports(spark, tmp_path):
    output_dir = tmp_path / "out"
    export_csv(spark.range(50), str(output_dir), ["Id"], "US")
    assert values(export_csv(spark.range(2), str(output_dir), ["Id"], "US")) == [
        (0,),
        (1,),
    ]
    assert len(list((tmp_path / "out.earlier").iterdir())) == 1
    with pytest.raises(ValueError, match="date style"):
        export_csv(spark.range(1), str(output_dir), ["Id"], "ISO")
    with pytest.raises(FileExistsError, match="not an earlier export"):
        export_csv(spark.range(1), str(tmp_path), ["Id"], "US")
