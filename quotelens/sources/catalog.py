"""Input table readers that enforce declared schemas and normalize missing values to null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField

from quotelens.sources.schemas import SCHEMAS

# Partition columns, preserved when present in the source to allow partition pruning.
_DAY_COLUMNS = {"dealer_quotes": "quote_date"}

# Code columns that jobs filter on. They are not cleaned, because that would prevent predicate pushdown.
_CODE_COLUMNS = {
    "securities": ("sec_type", "status", "sector"),
    "prices": ("batch",),
    "instrument_ids": ("validated",),
}

_MAX_CONFIGURATION_ROWS = 10_000


class MissingColumnError(ValueError):
    """Raised when a source is missing a column from its declared schema."""


def _check_columns(table: str, source_columns: Sequence[str]) -> None:
    present = {name.lower() for name in source_columns}
    missing = [name for name in SCHEMAS[table].names if name not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks the columns {', '.join(missing)}")


def _cleaned_column_sql(table: str, column: StructField) -> str:
    expr = f"CAST({column.name} AS {column.dataType.simpleString()})"
    if (
        column.dataType == StringType()
        and column.nullable
        and column.name not in _CODE_COLUMNS.get(table, ())
    ):
        expr = f"CASE WHEN {expr} <> '' THEN {expr} END"
    elif column.dataType == DoubleType():
        expr = f"nanvl({expr}, NULL)"
    return f"{expr} AS {column.name}"


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast a batch or streaming DataFrame to the schema of ``table``, converting empty strings and NaN to null."""
    source_columns = df.columns
    _check_columns(table, source_columns)
    partition_columns = [
        name for name in source_columns if name == _DAY_COLUMNS.get(table)
    ]
    return df.selectExpr(
        *(_cleaned_column_sql(table, column) for column in SCHEMAS[table]),
        *partition_columns,
    )


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files as ``table``. Raise on missing columns, which Spark would otherwise read as null."""
    _check_columns(table, spark.read.parquet(path).columns)
    return conform_to_schema(spark.read.schema(SCHEMAS[table]).parquet(path), table)


def collect_configuration_rows(df: DataFrame) -> list[Row]:
    """Collect a configuration table of column metadata to the driver, raising if it exceeds the row limit."""
    rows = df.limit(_MAX_CONFIGURATION_ROWS + 1).collect()
    if len(rows) > _MAX_CONFIGURATION_ROWS:
        raise ValueError(
            f"a configuration table may hold at most {_MAX_CONFIGURATION_ROWS} rows"
        )
    return rows


class Catalog:
    """Input tables by name, read from ``<folder>/<name>.parquet`` unless provided in ``overrides``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._tables = {
            name: conform_to_schema(df, name) for name, df in (overrides or {}).items()
        }

    def path(self, table: str) -> str:
        """Return the path to the table's Parquet file or folder."""
        return f"{self._folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = read_table(self.spark, self.path(table), table)
        return self._tables[table]

    def having(self, table: str, **filters: Sequence[str]) -> DataFrame:
        """Return a superset of the rows where each string column in ``filters`` has one of the given values."""
        return self[table]

    def quotes_for(self, run_date: date, lag_days: int) -> DataFrame:
        """Return a superset of the quotes in the lookback window.

        File sources need no filtering here, because Spark pushes predicates down to the scan.
        """
        return self["dealer_quotes"]

    def prices_for(self, pricing_date: date, batch: str) -> DataFrame:
        """Return a superset of the prices for the given date and batch."""
        return self["prices"]
