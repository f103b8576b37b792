"""Tests for reading back CSV exports, using synthetic records."""

import pytest

from quotelens.operators.edits import VALUE_COLUMNS
from quotelens.sources import csv_files
from tests.support import get_physical_plan, spark_settings, values
from tests.tables import create_input_df, make_color_history_row


@pytest.mark.parametrize("size", [0, 500])
def test_sorted_export_numbers_records_across_files_without_extra_sort(
    spark, tmp_path, monkeypatch, size
):
    input_df = spark.range(size, numPartitions=12).selectExpr(
        "id", "repeat('two\\nlines', int(id % 97)) AS note"
    )
    monkeypatch.setattr(
        type(input_df),
        "repartitionByRange",
        lambda *_: pytest.fail("the records were sorted again"),
    )
    with spark_settings(spark, {"spark.sql.files.minPartitionNum": "3"}):
        exported_df = csv_files.export_sorted_csv(
            input_df, str(tmp_path / "export"), input_df.columns
        )
    assert exported_df.columns == ["record_no", "id", "note", "file"]
    assert values(exported_df, "record_no", "id") == [
        (index + 1, index) for index in range(size)
    ]


@pytest.mark.parametrize("style", ["US", "EU"])
def test_parse_exported_history_matches_import_without_reparsing_csv(
    spark, tmp_path, style
):
    texts = [
        'a, "b"',
        '""',
        "c\nd",
        "e\r\nf",
        "g\rh",
        " i ",
        "j\\",
        "#k",
        "\N{EURO SIGN}",
        "MESSAGE_ID",
        None,
    ]
    rows = [
        make_color_history_row(13, message_id=text, comment_text=text) for text in texts
    ]
    rows += [
        make_color_history_row(None, px, bias_rank=None)
        for px in (None, 1e-9, -1e22, float("inf"))
    ]
    path = str(tmp_path / "export")
    exported_df = csv_files.parse_exported_history(
        csv_files.export_history_csv(
            create_input_df(spark, "color_history", rows), path, style
        ),
        style,
    )
    imported_df = csv_files.parse_history(csv_files.read_records(spark, path, style))
    assert values(exported_df, "problem", *VALUE_COLUMNS) == values(
        imported_df, "problem", *VALUE_COLUMNS
    )
    assert exported_df.count() == len(rows) - 1 and "from_csv" not in get_physical_plan(
        exported_df
    )
