"""Fixtures: one local Spark session that retries a failed task once, the shared input tables, and a store per test."""

import itertools
import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotelens import Desk, Store, build_session
from quotelens.queries import STANDARD
from tests.support import LARGE_DATA_CONF, spark_settings
from tests.tables import (
    make_attribute,
    generate_edge_case_tables,
    security,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # A half-hour UTC offset and DST expose any step that depends on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark):
    with spark_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, data_root):
    return write_tables(
        tmp_path_factory.mktemp("odd"), data_root, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def make_desk(spark, tmp_path, data_root):
    """Return a factory that builds a ``Desk`` from a few rows, with one USD security, "A", by default."""

    def build_desk(**tables):
        tables = {
            "securities": [security()],
            "security_attributes": [make_attribute("Currency", "USD")],
            **tables,
        }
        data_dir = write_tables(tmp_path / "data", data_root, **tables)
        return Desk.open(
            spark, data_dir, replace(STANDARD, store_dir=str(tmp_path / "store"))
        )

    return build_desk


@pytest.fixture(scope="module")
def one_alias_index_per_folder():
    """Cache the alias index per input dataset within a module, since most queries start by building the same one."""
    build_index, cache = Desk.alias_index.func, {}

    def get_cached_index(desk):
        path = desk.tables.path("securities")
        if path not in cache:
            cache[path] = build_index(desk)
        return cache[path]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Desk, "alias_index", property(get_cached_index))
        yield
