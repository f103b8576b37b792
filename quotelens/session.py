"""Spark session setup and the shared scratch folder that jobs use to truncate lineage."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quotelens.sources.folder import Folder

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SCRATCH_NAME_CONF = "spark.quotelens.scratchName"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
ROWS_PER_TASK_CONF = "spark.quotelens.rowsPerTask"
BROADCAST_BYTES_CONF = "spark.quotelens.broadcastBytes"
KEY_BUCKETS_CONF = "spark.quotelens.keyBuckets"

# On a mounted file system, Hadoop writes a checksum file per data file and forks a process to chmod each one. Skip
# these files: Parquet has its own checksums, and a stale checksum would make an edited CSV file unreadable.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_INPUT_BYTES_PER_FILE = 16 << 20

# Number of threads inside ``_temporarily_enable_conf``, per session and config key.
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = threading.Lock()

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key from the skew join.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The iterative jobs run more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Unix sockets reduce Python worker latency on short tasks, but cluster temp paths can exceed the socket path limit.
_UNIX_SOCKETS_CONF = "spark.python.unix.domain.socket.enabled"
_MAX_SOCKET_DIR_LENGTH = 50


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for skewed data. Omit ``master`` when using ``spark-submit``."""
    local = (master or "").startswith("local") and os.name == "posix"
    defaults = _SESSION_DEFAULTS | {
        _UNIX_SOCKETS_CONF: local
        and len(tempfile.gettempdir()) <= _MAX_SOCKET_DIR_LENGTH
    }
    builder = SparkSession.builder.appName("quotelens").config(
        map={**defaults, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per task for a single key before that key is split (``ROWS_PER_TASK_CONF``)."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for the measured size of the alias index (``BROADCAST_BYTES_CONF``)."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 << 20)))


def key_buckets(spark: SparkSession) -> int:
    """Return the number of buckets for new tables that are bucketed by key (``KEY_BUCKETS_CONF``)."""
    return int(spark.conf.get(KEY_BUCKETS_CONF, "16"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that the cluster names in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="quotelens-"))
        checkpoint_dir = context.getCheckpointDir()
    return Folder(spark, checkpoint_dir)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{shared_folder(spark).path}/{spark.conf.get(_SCRATCH_NAME_CONF, 'quotelens')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Switch the session to a new scratch folder within the block, and delete the folder on exit.

    DataFrames created in the block may read from the folder, so write or collect results before exiting.
    """
    previous_name = spark.conf.get(_SCRATCH_NAME_CONF, "quotelens")
    name = f"quotelens-{uuid.uuid4().hex}"
    folder = shared_folder(spark) / name
    spark.conf.set(_SCRATCH_NAME_CONF, name)
    try:
        yield
    finally:
        spark.conf.set(_SCRATCH_NAME_CONF, previous_name)
        folder.remove()


@contextmanager
def _temporarily_enable_conf(
    spark: SparkSession, key: str, disabled_value: str, enabled_value: str
) -> Iterator[None]:
    """Enable a config if it is disabled, and restore it when the last thread exits the block."""
    with _conf_ref_counts_lock:
        should_override = (
            _conf_ref_counts[spark, key] > 0
            or spark.conf.get(key).lower() == disabled_value
        )
        if should_override:
            _conf_ref_counts[spark, key] += 1
            spark.conf.set(key, enabled_value)
    try:
        yield
    finally:
        if should_override:
            with _conf_ref_counts_lock:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.set(key, disabled_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each write in the block finishes, without waiting for garbage collection."""
    return _temporarily_enable_conf(spark, _SHUFFLE_CLEANUP_CONF, "false", "true")


def concurrent_file_writers(
    spark: SparkSession, max_writers: int
) -> AbstractContextManager[None]:
    """Allow ``max_writers`` open files per task in partitioned writes. A task sorts its rows only if it needs more."""
    return _temporarily_enable_conf(
        spark, _MAX_FILE_WRITERS_CONF, "0", str(max_writers)
    )


def _coalesce_small_output(df: DataFrame) -> DataFrame:
    """Reduce the partition count when the input is small and AQE partition coalescing is disabled."""
    spark = df.sparkSession
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        return df
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )
    num_files = max(
        spark.sparkContext.defaultParallelism, input_bytes // _INPUT_BYTES_PER_FILE
    )
    return df.repartition(num_files) if num_files < shuffle_partitions(spark) else df


def materialize(
    df: DataFrame, options: Mapping[str, str] | None = None, *, in_order: bool = False
) -> DataFrame:
    """Write ``df`` to the shared folder with the given Parquet options and read it back, so it is computed once.

    The copy survives executor loss. Unlike a checkpoint, it supports column pruning and has accurate size statistics,
    so downstream joins broadcast it only if it is actually small. ``in_order`` writes each partition unchanged.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    with eager_shuffle_cleanup(spark):
        writer = (df if in_order else _coalesce_small_output(df)).write
        writer.options(**NO_CHECKSUM_FILES, **(options or {})).parquet(path)
    return (
        spark.read.schema(df.schema)
        .option("parquet.page.verify-checksum.enabled", "true")
        .parquet(path)
    )


def materialize_in_buckets(
    df: DataFrame, key: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``df`` with one bucket per shuffle partition, so joins on ``key`` shuffle only the other side.

    Spark reads bucketing metadata only from its catalog, so the table is registered, loaded and then dropped.
    """
    spark = df.sparkSession
    name = f"quotelens_{uuid.uuid4().hex}"
    with eager_shuffle_cleanup(spark):
        writer = repartition_evenly(df, key).write.options(
            **NO_CHECKSUM_FILES, **(options or {})
        )
        writer.bucketBy(shuffle_partitions(spark), key).saveAsTable(
            name, "parquet", path=scratch_path(spark, "step")
        )
    bucketed = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed


def repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step whose cost Spark would underestimate from data size."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
