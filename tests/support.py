"""Helpers for comparing results, inspecting query plans and injecting job failures."""

import io
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest

from quotelens.queries.equivalents import equivalent_sql
from quotelens.session import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF
from quotelens.sources.folder import Folder

# Force the large-data code paths (shuffling, salting and slicing) even on tiny tables.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    BROADCAST_BYTES_CONF: "0",
    ROWS_PER_TASK_CONF: "4",
}


@contextmanager
def spark_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_publishing(table_name, version):
    """Inject a failure between writing and committing the given table version, and assert that the block raises it."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder, name, text):
        if (
            folder.path.endswith(f"/{table_name}/versions")
            and int(name.removesuffix(".json")) == version
        ):
            raise OSError("stopped by the test")
        original_create_text(folder, name, text)

    with mock.patch.object(Folder, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="by the test"
    ):
        yield


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(data_dir, sql):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row):
    return [
        (value is None, round(value, 5) if isinstance(value, float) else value)
        for value in row
    ]


def _sorted_rows(table):
    return sorted(
        zip(*(table[name].to_pylist() for name in sorted(table.column_names))),
        key=_sort_key,
    )


def _types(table):
    """Map column names to types, ignoring list element names and nullability, which differ between engines."""
    column_types = zip(table.column_names, table.schema.types)
    return {
        name: [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for name, dtype in column_types
    }


def _approx_row(row):
    return tuple(
        (
            pytest.approx(value, rel=1e-12, abs=1e-12)
            if isinstance(value, float)
            else value
        )
        for value in row
    )


def assert_same_rows(df, expected):
    """Assert that a DataFrame has the same columns, types and rows as an Arrow table, ignoring order."""
    actual = df.toArrow()
    assert _types(actual) == _types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or actual_row == _approx_row(expected_row)


def assert_matches_sql(df, data_dir, query_name):
    """Assert that a DataFrame matches the result of the equivalent SQL for ``query_name``."""
    assert_same_rows(df, run_sql(data_dir, equivalent_sql(query_name)))


def values(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=_sort_key
    )


def collect_shuffle_stats(df):
    """Execute a DataFrame and return the column names and row count of each shuffle."""

    def iter_shuffles(node):
        if node.nodeName() == "Exchange":
            column_names = [
                node.output().apply(i).name() for i in range(node.output().size())
            ]
            yield column_names, node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffles(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffles(node.children().apply(i))

    df.collect()
    return list(iter_shuffles(df._jdf.queryExecution().executedPlan().executedPlan()))
