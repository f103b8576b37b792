"""Persist the identifier closure and update it incrementally as mappings change, so jobs need not recompute it."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, struct, to_json, xxhash64

from quotelens.operators import aliases
from quotelens.session import materialize
from quotelens.sources.store import Store, VersionedTable

CLOSURE = "identifier_closure"

_COLUMNS = ["kind", "sec_id", "alias_id", "alias_type", "hops"]


def _as_roots(universe: DataFrame) -> DataFrame:
    return universe.selectExpr("'ROOT'", "sec_id", "sec_id", "string(NULL)", "0").toDF(
        *_COLUMNS
    )


def _as_edges(mappings: DataFrame) -> DataFrame:
    edges = mappings.dropna(subset="orig_id").selectExpr(
        "'EDGE'", "orig_id", "alias_id", "alias_type", "int(NULL)"
    )
    return edges.toDF(*_COLUMNS)


def _as_aliases(closure: DataFrame) -> DataFrame:
    return closure.withColumn("kind", lit("ALIAS")).select(_COLUMNS)


def _select_mappings(inputs: DataFrame) -> DataFrame:
    return inputs.filter("kind = 'EDGE'").withColumnRenamed("sec_id", "orig_id")


def _checksum(inputs: DataFrame) -> str:
    """Compute an order-independent checksum of a set of rows."""
    row_json = to_json(struct(*_COLUMNS))
    return str(
        tuple(
            inputs.agg(
                count("*"), *(bit_xor(xxhash64(lit(salt), row_json)) for salt in (0, 1))
            ).first()
        )
    )


def _read_closure(table: VersionedTable) -> DataFrame:
    return table.read().filter("kind = 'ALIAS'").drop("kind")


def _update_closure(table: VersionedTable, inputs: DataFrame, checksum: str) -> None:
    stored_df = table.read()
    previous_inputs = stored_df.filter("kind <> 'ALIAS'").withColumn("sign", lit(-1))
    diff_df = (
        inputs.withColumn("sign", lit(1))
        .union(previous_inputs)
        .groupBy(_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
    )
    changed_df = materialize(diff_df.filter("sign <> 0"))
    changed_roots = changed_df.filter("kind = 'ROOT'")
    restart_depths = materialize(
        aliases.restart_depths(
            stored_df.filter("kind <> 'EDGE'"),
            _select_mappings(changed_df),
            changed_roots,
        )
    )

    buckets = table.buckets_of(
        changed_df.select("sec_id").union(restart_depths.select("sec_id"))
    )
    bucket_df = table.read(buckets).exceptAll(
        changed_df.filter("sign < 0").drop("sign")
    )
    bucket_df = materialize(bucket_df.union(changed_df.filter("sign > 0").drop("sign")))
    closure = aliases.resume_closure(
        bucket_df.filter("kind <> 'EDGE'").drop("kind"),
        restart_depths,
        _select_mappings(inputs),
    )
    table.replace_partitions(
        bucket_df.filter("kind <> 'ALIAS'").union(_as_aliases(closure)),
        buckets,
        inputs=checksum,
    )


class StoredClosure:
    """The transitive closure and its input roots and mappings, stored in one atomically updated table.

    An update traverses only from roots that reach a changed mapping, resuming at the depth where they reach it.
    It rewrites only the buckets of those roots and mappings. The traversal completes before anything is
    committed, so a failure leaves the previous closure in place.
    """

    def __init__(self, store: Store) -> None:
        self._table = store.table(CLOSURE, bucket_key="sec_id")

    def read(self) -> DataFrame:
        """Return a snapshot of (sec_id, alias_id, alias_type, hops) that is unaffected by later updates."""
        return _read_closure(self._table)

    def refresh(self, universe: DataFrame, mappings: DataFrame) -> DataFrame:
        """Sync the closure with the full input tables and return it. Unchanged inputs cost only one checksum."""
        return self._follow(_as_roots(universe).union(_as_edges(mappings)).distinct())

    def apply(
        self, added_mappings: DataFrame, removed_mappings: DataFrame
    ) -> DataFrame:
        """Delete the removed mappings, including duplicates, then insert the added ones and return the new closure."""
        stored_inputs = self._table.read().filter("kind <> 'ALIAS'")
        return self._follow(
            stored_inputs.subtract(_as_edges(removed_mappings))
            .union(_as_edges(added_mappings))
            .distinct()
        )

    def _follow(self, inputs: DataFrame) -> DataFrame:
        checksum = _checksum(inputs)
        while (table := self._table.pinned()).version().progress.get(
            "inputs"
        ) != checksum:
            # Jobs may write concurrently. On a commit conflict, retry from the version the other job committed.
            with suppress(FileExistsError):
                if table.exists():
                    _update_closure(table, materialize(inputs), checksum)
                else:
                    closure = aliases.identifier_closure(
                        inputs.filter("kind = 'ROOT'"), _select_mappings(inputs)
                    )
                    table.replace(inputs.union(_as_aliases(closure)), inputs=checksum)
        return _read_closure(table)
