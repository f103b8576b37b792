"""Versioned output tables with atomic commits.

Overwriting a Parquet directory deletes it before the new rows exist, which is unsafe for a job that reads its own
previous output. Instead, each write goes to a new directory and is then committed by publishing a small manifest that
lists the table's data directories::

    <table>/data/write_id=<id>/[<day column>=<day>/ or key_bucket=<number>/]part-*.parquet
    <table>/versions/<number>.json

A job that stops before committing leaves the table unchanged. Nothing is ever deleted. One writer per table is
assumed; if a concurrent writer commits first, the other fails rather than losing rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from quotelens.session import key_buckets, concurrent_file_writers
from quotelens.sources.folder import Folder

# A partition value: a date or a hash bucket number.
Partition = date | int | None

_BUCKET = "key_bucket"

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A task writes up to this many date partitions at once and buffers one row group for each, regardless of row count.
_MAX_OPEN_PARTITIONS = 32
_ROW_GROUP_BYTES = 16 << 20


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. The limit tells the optimizer that it is empty, so reading it launches no tasks."""
    return spark.createDataFrame([], schema).limit(0)


def _format_version_filename(number: int) -> str:
    return f"{number:010d}.json"


def partition_of(part: str) -> Partition:
    """Parse the date or bucket from a data directory path. Return None for null dates and unpartitioned tables."""
    value = part.partition("/")[2].partition("=")[2]
    if value in ("", _NULL_PARTITION):
        return None
    return int(value) if value.isdigit() else date.fromisoformat(value)


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a committed table version. Version 0 represents a table that has never been written.

    Attributes:
        parts: The data directories that make up the table.
        added: The subset of ``parts`` written by this version.
        progress: Writer progress metadata, committed atomically with the rows it describes.
        buckets: The number of hash buckets, fixed by the first bucketed write.
    """

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    parts: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)
    buckets: int = 0


class VersionedTable:
    """A versioned Parquet table, optionally partitioned by ``day_column`` or by a hash of ``bucket_key``."""

    def __init__(
        self,
        folder: Folder,
        day_column: str | None = None,
        bucket_key: str | None = None,
    ) -> None:
        self.folder = folder
        self.day_column = day_column
        self.bucket_key = bucket_key
        self._pinned: TableVersion | None = None

    def pinned(self, number: int | None = None) -> VersionedTable:
        """Return a snapshot at the current or given version. Reads ignore newer versions; writes fail if one exists."""
        table = VersionedTable(self.folder, self.day_column, self.bucket_key)
        table._pinned = self.version() if number is None else self._load(number)
        return table

    def version(self) -> TableVersion:
        """Return the pinned or latest version. Numbers are contiguous, so an exponential search takes few probes."""
        if self._pinned:
            return self._pinned
        versions_dir = self.folder / "versions"
        number, stride = 0, 1
        while stride:
            if (versions_dir / _format_version_filename(number + stride)).exists():
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return self._load(number)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version().number > 0

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to ``partitions``. Later writes do not affect the result."""
        version = self.version()
        selected_parts = [
            part
            for part in version.parts
            if partitions is None or partition_of(part) in partitions
        ]
        return self._scan(version, selected_parts)

    def read_version(self, number: int) -> DataFrame:
        """Read the table as of the given version."""
        return self.pinned(number).read()

    def buckets_of(self, df: DataFrame) -> set[Partition]:
        """Return the buckets that the keys in ``df`` hash to."""
        return {
            bucket
            for (bucket,) in df.select(self._bucket(self.version()))
            .distinct()
            .collect()
        }

    def last_write(self) -> tuple[DataFrame, set[Partition]]:
        """Return the rows added by the latest version, and their partitions."""
        version = self.version()
        return self._scan(version, version.added), set(map(partition_of, version.added))

    def replace(self, df: DataFrame, **progress: Any) -> None:
        """Overwrite the table with ``df``, discarding the previous progress metadata."""
        base = self.version()
        self._publish(base, [], self._write(base, df), df.schema, progress)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition], **progress: Any
    ) -> None:
        """Overwrite only the given partitions with ``df``, emptying any for which it has no rows."""
        base = self.version()
        added = self._write(base, df)
        unexpected_parts = [
            part for part in added if partition_of(part) not in partitions
        ]
        if unexpected_parts:
            raise ValueError(
                f"rows of {partition_of(unexpected_parts[0])} lie outside the days or buckets being replaced"
            )
        retained = [part for part in base.parts if partition_of(part) not in partitions]
        self._publish(base, retained, added, df.schema, base.progress | progress)

    def append(self, df: DataFrame, **progress: Any) -> None:
        """Append ``df`` to the table."""
        base = self.version()
        self._publish(
            base, base.parts, self._write(base, df), df.schema, base.progress | progress
        )

    def _load(self, number: int) -> TableVersion:
        versions_dir = self.folder / "versions"
        return (
            TableVersion(
                **json.loads(versions_dir.read_text(_format_version_filename(number)))
            )
            if number
            else TableVersion()
        )

    def _bucket_count(self, base: TableVersion) -> int:
        return base.buckets or (
            key_buckets(self.folder.spark) if self.bucket_key else 0
        )

    def _bucket(self, base: TableVersion) -> Column:
        return pmod(xxhash64(self.bucket_key), lit(self._bucket_count(base)))

    def _scan(self, version: TableVersion, parts: list[str]) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"no table is stored at {self.folder.path}")
        spark = self.folder.spark
        schema = StructType.fromJson(version.schema)
        data_dir = f"{self.folder.path}/data"
        if not parts:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", data_dir)
        return reader.parquet(*(f"{data_dir}/{part}" for part in parts)).to(schema)

    def _write(self, base: TableVersion, df: DataFrame) -> list[str]:
        write_dir = f"write_id=w{uuid.uuid4().hex}"
        target = self.folder / f"data/{write_dir}"
        if self.bucket_key:
            bucketed_df = df.withColumn(_BUCKET, self._bucket(base)).hint(
                "rebalance", _BUCKET
            )
            bucketed_df.write.parquet(target.path, partitionBy=_BUCKET)
        elif self.day_column:
            with concurrent_file_writers(df.sparkSession, _MAX_OPEN_PARTITIONS):
                writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
                writer.parquet(target.path, partitionBy=self.day_column)
        else:
            df.write.parquet(target.path)
            return [write_dir]
        return [f"{write_dir}/{partition}" for partition in target.names()]

    def _publish(
        self,
        base: TableVersion,
        retained: list[str],
        added: list[str],
        schema: StructType,
        progress: dict[str, Any],
    ) -> None:
        if (
            retained
            and schema.simpleString() != StructType.fromJson(base.schema).simpleString()
        ):
            raise ValueError(
                f"the new rows do not have the columns of {self.folder.path}"
            )
        schema_json = schema.toNullable().jsonValue()
        version = TableVersion(
            base.number + 1,
            schema_json,
            retained + added,
            added,
            progress,
            self._bucket_count(base),
        )
        (self.folder / "versions").create_text(
            _format_version_filename(version.number), json.dumps(asdict(version))
        )


class Store:
    """A directory of output tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def table(
        self, name: str, day_column: str | None = None, *, bucket_key: str | None = None
    ) -> VersionedTable:
        """Return the named table, which need not exist yet. A full scan needs no ``day_column`` or ``bucket_key``."""
        return VersionedTable(self.folder / name, day_column, bucket_key)
