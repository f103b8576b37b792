"""Output tables with exactly-once micro-batch writes.

After a restart, Spark replays the last batch with the same ID. Each table commits that ID together with the batch's
rows, so it detects the replay even if the job stopped between the writes to two tables.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from quotelens.operators.ordering import top_n_per_group
from quotelens.sources.store import VersionedTable, partition_of

# Batch ID for a table's initial load, before its stream starts. Spark numbers batches from 0.
SEED_BATCH = -1


def has_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch has already been committed to the table."""
    return table.version().progress.get("batch_id", SEED_BATCH - 1) >= batch_id


def append_idempotent(
    table: VersionedTable,
    df: DataFrame,
    batch_id: int,
    max_parts: int = 256,
    fold: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append a batch's rows, unless an earlier attempt already committed them.

    Any partition that has accumulated ``max_parts`` appends is compacted first, applying ``fold`` to its rows.
    """
    if has_batch(table, batch_id):
        return
    part_counts = Counter(map(partition_of, table.version().parts))
    to_compact = {
        partition for partition, count in part_counts.items() if count >= max_parts
    }
    if to_compact:
        table.replace_partitions(fold(table.read(to_compact)), to_compact)
    table.append(df, batch_id=batch_id)


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    A batch writes only the rows it changes, and readers select the latest row per key. Compaction drops superseded rows
    whenever a partition has accumulated ``max_parts`` writes, which bounds how much a reader has to merge.
    """

    def __init__(
        self, table: VersionedTable, keys: Sequence[str], max_parts: int = 16
    ) -> None:
        self.table = table
        self.keys = list(keys)
        self._max_parts = max_parts

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``keys_df``, whose columns must be a subset of the keys.

        Passing ``keys_df`` requires a table bucketed by one of its columns. Only the matching buckets are scanned.
        """
        if keys_df is None:
            changes_df = self.table.read()
        else:
            changes_df = self.table.read(self.table.buckets_of(keys_df)).join(
                keys_df, keys_df.columns, "left_semi"
            )
        return self._newest(changes_df).drop("_batch_id", "_deleted")

    def seed(self, df: DataFrame, **progress: Any) -> None:
        """Overwrite the table with ``df`` as the initial load before a stream starts."""
        seed_df = df.withColumns(
            {"_deleted": lit(False), "_batch_id": lit(SEED_BATCH).cast("long")}
        )
        self.table.replace(seed_df, batch_id=SEED_BATCH, **progress)

    def upsert(
        self, df: DataFrame, batch_id: int, deleting: DataFrame | None = None
    ) -> None:
        """Atomically delete the keys in ``deleting`` and then upsert the rows in ``df``."""
        changes_df = df.withColumn("_deleted", lit(False))
        if deleting is not None:
            tombstones_df = deleting.select(*self.keys, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        batch_df = changes_df.withColumn("_batch_id", lit(batch_id).cast("long"))
        append_idempotent(
            self.table, batch_df, batch_id, self._max_parts, fold=self._newest
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            changes_df, self.keys, [desc("_batch_id"), "_deleted"]
        ).filter("NOT _deleted")
