"""Read input tables from a relational database over JDBC."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, TimestampNTZType

from quotelens.functions.dates import lookback_bounds
from quotelens.session import materialize
from quotelens.sources.catalog import Catalog, conform_to_schema
from quotelens.sources.schemas import SCHEMAS

_TIME_AS_TEXT = "CAST({0} AS VARCHAR(32))"

# Derby's cast shifts timestamps that fall in a DST gap of its JVM's time zone, so extract the hour separately.
_DERBY_TIME_AS_TEXT = (
    "SUBSTR(VARCHAR({0}), 1, 11) || TRIM(CHAR(HOUR({0}))) || SUBSTR(VARCHAR({0}), 14)"
)


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC connection settings. The URL and options may contain credentials, so they are excluded from ``repr``.

    Attributes:
        options: Additional Spark JDBC options, such as ``user`` and ``password``.
        connections: Maximum number of concurrent connections per read.
        time_as_text: SQL template that formats the timestamp ``{0}`` as an ISO string, if a plain cast does not.
        tables: The input tables to read from this database, mapped to their database table names.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    time_as_text: str | None = None
    tables: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.tables) - set(SCHEMAS)):
            raise ValueError(f"these are not input tables: {', '.join(unknown)}")

    def select_time(self, column: str) -> str:
        """Build SQL that selects a naive timestamp as a string, so JDBC does not apply each executor's time zone."""
        default_template = (
            _DERBY_TIME_AS_TEXT if self.url.startswith("jdbc:derby:") else _TIME_AS_TEXT
        )
        return f"{(self.time_as_text or default_template).format(column)} AS {column}"

    def read(
        self, spark: SparkSession, query: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a query's result, range-partitioned on the integer column ``split_by`` for parallelism if given.

        The first and last ranges are unbounded, so no row is dropped or duplicated regardless of the bounds.
        """
        reader = spark.read.format("jdbc").options(
            **{"fetchsize": "10000", **self.options, "url": self.url}
        )
        if split_by:
            bounds_query = f"SELECT MIN({split_by}) AS lowest, MAX({split_by}) AS highest FROM ({query}) bounded"
            lower_bound, upper_bound = self.read(spark, bounds_query).collect()[0]
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=int(lower_bound),
                    upperBound=int(upper_bound),
                    numPartitions=self.connections,
                )
        return reader.option("dbtable", f"({query}) fetched").load()


def _partition_column_sql(key: StructField) -> str:
    """Build SQL for the JDBC partition column: an integer key, or the check digit that ends most identifiers."""
    if isinstance(key.dataType, IntegralType):
        return key.name
    when_clauses = " ".join(
        f"WHEN {key.name} LIKE '%{digit}' THEN {digit}" for digit in range(1, 10)
    )
    return f"CASE {when_clauses} ELSE 0 END"


def fetch_table(
    spark: SparkSession, database: DatabaseConfig, table: str, predicate: str = "1 = 1"
) -> DataFrame:
    """Read an input table, pushing ``predicate`` down to the database so that only matching rows are transferred."""
    schema = SCHEMAS[table]
    columns = (
        (
            database.select_time(col.name)
            if col.dataType == TimestampNTZType()
            else col.name
        )
        for col in schema
    )
    select_list = (
        f"{', '.join(columns)}, {_partition_column_sql(schema[0])} AS fetch_part"
    )
    query = f"SELECT {select_list} FROM {database.tables.get(table, table)} WHERE {predicate}"
    return conform_to_schema(database.read(spark, query, split_by="fetch_part"), table)


def fetch_quotes(
    spark: SparkSession, database: DatabaseConfig, run_day: date, lag_days: int
) -> DataFrame:
    """Read the quotes in a run's lookback window."""
    start, end = (f"{{ts '{bound}'}}" for bound in lookback_bounds(run_day, lag_days))
    return fetch_table(
        spark, database, "dealer_quotes", f"quote_time BETWEEN {start} AND {end}"
    )


def _prefilter_predicate(column: str, values: Sequence[str]) -> str:
    """Build a SQL predicate that matches a superset of the rows whose string ``column`` is in ``values``.

    LIKE avoids the space padding that equality applies in many databases. Any character that a dialect might treat as
    syntax is replaced with a wildcard, so Spark must apply the exact filter afterwards.
    """
    patterns = sorted({re.sub(r"[^A-Za-z0-9 ]+", "%", value) for value in values})
    return (
        "("
        + " OR ".join(
            [f"{column} LIKE '{pattern}'" for pattern in patterns] or ["1 = 0"]
        )
        + ")"
    )


def fetch_prices(
    spark: SparkSession, database: DatabaseConfig, pricing_date: date, batch: str
) -> DataFrame:
    """Read the prices for one date and batch."""
    predicate = f"market_date = {{d '{pricing_date}'}} AND {_prefilter_predicate('batch', [batch])}"
    return materialize(fetch_table(spark, database, "prices", predicate)).filter(
        F.col("batch") == batch
    )


class DatabaseCatalog(Catalog):
    """Input catalog that reads the tables listed in the database config over JDBC.

    Results are materialized before use. The database is therefore queried once, however often a job rereads the rows or
    loses an executor, and its collation does not affect any result.
    """

    def __init__(
        self, spark: SparkSession, folder: str, database: DatabaseConfig
    ) -> None:
        super().__init__(spark, folder)
        self._database, self._fetched = database, {}

    def __getitem__(self, table: str) -> DataFrame:
        return self.having(table)

    def having(self, table: str, **filters: Sequence[str]) -> DataFrame:
        if table not in self._database.tables:
            return super().__getitem__(table)
        predicate = (
            " AND ".join(
                _prefilter_predicate(column, values)
                for column, values in filters.items()
            )
            or "1 = 1"
        )
        if (table, predicate) not in self._fetched:
            self._fetched[table, predicate] = materialize(
                fetch_table(self.spark, self._database, table, predicate)
            )
        return self._fetched[table, predicate]

    def quotes_for(self, run_day: date, lag_days: int) -> DataFrame:
        if "dealer_quotes" not in self._database.tables:
            return super().quotes_for(run_day, lag_days)
        return materialize(fetch_quotes(self.spark, self._database, run_day, lag_days))

    def prices_for(self, pricing_date: date, batch: str) -> DataFrame:
        if "prices" not in self._database.tables:
            return super().prices_for(pricing_date, batch)
        return fetch_prices(self.spark, self._database, pricing_date, batch)
