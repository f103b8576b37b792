"""Tests for versioned tables, streaming job tables and input loading."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from quotelens import Catalog
from quotelens.operators.quotes import filter_lookback_window
from quotelens.session import materialize
from quotelens.sources.catalog import MissingColumnError
from quotelens.sources.keyed import KeyedTable, append_idempotent
from tests.support import (
    get_physical_plan,
    spark_settings,
    stopped_before_publishing,
    values,
)
from tests.tables import (
    NAN,
    create_arrow_table,
    at,
    january_date,
    create_input_df,
    make_quote,
    security,
)


def rows(spark, *pairs):
    return spark.createDataFrame(
        [(day and january_date(day), text) for day, text in pairs],
        "day date, text string",
    )


def test_table_can_be_overwritten_with_data_derived_from_itself(spark, store):
    table = store.table("notes")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(spark, (1, "a")), author="first", checked=True)
    original_df = table.read()
    table.replace(original_df.selectExpr("day", "upper(text) AS text"), author="second")
    assert (values(original_df, "text"), values(table.read(), "text")) == (
        [("a",)],
        [("A",)],
    )
    assert table.version().progress == {"author": "second"}
    table.append(original_df, batch_id=0)
    assert table.version().progress == {"author": "second", "batch_id": 0}


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, store):
    table = store.table("notes")
    table.replace(rows(spark, (1, "a")))
    with pytest.raises(PySparkException):
        table.replace(
            rows(spark, (2, "b")).selectExpr("day", "string(raise_error(text)) AS text")
        )
    with stopped_before_publishing("notes", version=2):
        table.replace(rows(spark, (3, "c")))
    assert values(table.read()) == [(january_date(1), "a")]


def test_replace_partitions_overwrites_only_listed_partitions(spark, store):
    table = store.table("notes", "day")
    table.replace(rows(spark, (1, "a"), (2, "b"), (3, "c"), (None, "d")))
    table.replace_partitions(rows(spark, (2, "B")), [january_date(2), january_date(3)])
    assert values(table.read()) == [
        (january_date(1), "a"),
        (january_date(2), "B"),
        (None, "d"),
    ]
    assert values(table.read([None, january_date(9)])) == [(None, "d")]
    assert table.read([]).dtypes == table.read().dtypes
    with pytest.raises(ValueError, match="outside the days"):
        table.replace_partitions(rows(spark, (1, "x")), [january_date(2)])
    with pytest.raises(ValueError, match="do not have the columns"):
        table.append(rows(spark, (1, "x")).withColumnRenamed("text", "other"))


def test_append_is_idempotent_and_compacts_old_parts(spark, store):
    table = store.table("notes", "day")
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        append_idempotent(table, rows(spark, (1, str(batch_id))), batch_id, max_parts=2)
        assert values(table.last_write()[0], "text") == [(str(batch_id),)]
    assert values(table.read(), "text") == [(text,) for text in "01234"]
    assert (table.version().number, len(table.version().parts)) == (8, 2)


@pytest.mark.parametrize("day_column", [None, "day"])
def test_upserts_and_deletes_survive_compaction(spark, store, day_column):
    keyed_table = KeyedTable(store.table("notes", day_column), ["day"], max_parts=2)
    keyed_table.upsert(rows(spark, (1, "a"), (2, "b"), (3, "c")), 0)
    keyed_table.upsert(
        rows(spark, (1, "A")), 1, deleting=rows(spark, (1, None), (2, None))
    )
    assert values(keyed_table.read(), "text") == [("A",), ("c",)]
    keyed_table.upsert(
        rows(spark, (1, "AA"), (2, "back")), 2, deleting=rows(spark, (3, None))
    )
    keyed_table.upsert(rows(spark, (1, "repeated batch")), 2)
    assert values(keyed_table.read(), "text") == [("AA",), ("back",)]
    assert values(keyed_table.table.read().filter("day = '2024-01-01'"), "text") == [
        ("A",),
        ("AA",),
    ]


def test_missing_input_column_raises(spark, tmp_path):
    pq.write_table(
        create_arrow_table("securities", [security()]).drop_columns("status"),
        tmp_path / "securities.parquet",
    )
    with pytest.raises(MissingColumnError, match="securities lacks the columns status"):
        Catalog(spark, str(tmp_path))["securities"]


def test_dataframe_input_is_normalized_like_file_input(spark, tmp_path):
    input_df = spark.createDataFrame(
        create_arrow_table("dealer_quotes", [make_quote(NAN, bias="")])
    )
    catalog = Catalog(spark, str(tmp_path), {"dealer_quotes": input_df})
    assert values(catalog["dealer_quotes"], "price_bid", "bias") == [(None, None)]


def test_lookback_filter_prunes_date_partitions(spark, tmp_path):
    quotes_df = create_input_df(
        spark,
        "dealer_quotes",
        [make_quote(quote_time=at(20)), make_quote(quote_time=at(31, 0))],
    )
    writer = quotes_df.selectExpr(
        "*", "date(quote_time) AS quote_date"
    ).write.partitionBy("quote_date")
    writer.parquet(str(tmp_path / "dealer_quotes.parquet"))
    filtered_df = filter_lookback_window(
        Catalog(spark, str(tmp_path))["dealer_quotes"], january_date(30), 3
    )
    assert values(filtered_df, "quote_time") == [(at(31, 0),)]
    assert "PartitionFilters: [isnotnull(quote_date" in get_physical_plan(filtered_df)


def test_materialize_writes_few_files_for_small_result_without_aqe_coalescing(spark):
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "150",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, no_coalesce_conf):
        materialized_df = materialize(
            spark.range(2000).groupBy(expr("id % 1000 AS key")).count()
        )
    assert len(materialized_df.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert values(materialized_df) == [(key, 2) for key in range(1000)]


def test_pinned_table_does_not_read_or_overwrite_later_version(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(1))
    pinned = table.pinned()
    table.replace(spark.range(2))
    with pytest.raises(FileExistsError):
        pinned.replace(spark.range(3))
    assert (pinned.read().count(), table.read().count()) == (1, 2)


@pytest.mark.parametrize("days", [3, 40])
def test_partitioned_write_uses_bounded_concurrent_writers_to_avoid_sort(
    spark, store, monkeypatch, days
):
    table = store.table("t", "day")
    df = spark.range(0, 200, 1, 1)
    df = df.selectExpr("id", f"DATE '2024-01-01' + int(id % {days}) AS day")
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    table.replace(df)
    assert values(table.read()) == values(df)
    assert 3 < writer_limits[0] < 40 and spark.conf.get(conf_key) == "0"
