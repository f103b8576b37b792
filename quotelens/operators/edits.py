"""Detect analyst edits to an exported history and apply them to the current history with a three-way merge.

The files have no row ids, so edited records are matched against the *base*, the snapshot as it was exported, which
does have them. The result is a table of *edits*, a full outer join of the two sides:

* ``row_id``: the id of the corresponding history row;
* ``place``: the record's (record_no, file) in the edited files, null if it was deleted;
* ``was`` and ``now``: its values in the base and in the edited files, null where it is absent.

Edits with a non-null ``place`` become the base for the next change to the same files.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from quotelens.functions.text import row_fingerprint
from quotelens.operators.history import (
    INPUT_ORIGIN,
    RECORD_COLUMNS,
    to_stored_format,
    build_row_id,
)
from quotelens.operators.ordering import running_sums
from quotelens.session import materialize

VALUE_COLUMNS = ("sec_id", *RECORD_COLUMNS)

# Columns that must be equal for two records to match, from the strongest match key to the weakest.
_MATCH_COLUMN_SETS = (
    VALUE_COLUMNS,
    tuple(name for name in VALUE_COLUMNS if name != "comment_text"),
    tuple(name for name in VALUE_COLUMNS if name != "px"),
    ("sec_id", "run_date", "quote_date", "message_id", "bias"),
    ("sec_id", "run_date", "ticker", "bid", "ask", "px", "source_name"),
)

_CHANGED_CONDITION = "NOT was <=> now"


def _build_match_keys(records: DataFrame, is_edited: bool) -> DataFrame:
    flattened = records.select("place", "now.*")
    keys = (
        row_fingerprint(flattened.select(*columns).schema)
        for columns in _MATCH_COLUMN_SETS
    )
    return flattened.select(
        lit(is_edited).alias("edited"), "place", array(*keys).alias("keys")
    )


def match_records(base: DataFrame, edited: DataFrame) -> DataFrame:
    """Match records between two (place, now) DataFrames and return the (base_place, place) pairs.

    Each match key is tried in turn on the remaining unmatched records. Records that share a key are paired by
    position: first with first, and so on. This avoids pairwise comparison, however many duplicates there are.
    """
    unmatched = materialize(
        _build_match_keys(base, False).union(_build_match_keys(edited, True))
    )
    matches = []
    for key_index in range(len(_MATCH_COLUMN_SETS)):
        keyed = unmatched.withColumns({"key": col("keys")[key_index], "one": lit(1)})
        group_counts = keyed.groupBy("key", "edited").count()
        has_both_sides, max_group_size = group_counts.selectExpr(
            "bool_or(edited) <> bool_and(edited)", "max(count)"
        ).first()
        if matches and not has_both_sides:
            break
        by_position = running_sums(
            keyed, ["key", "edited"], "place", ["one"], max_group_size or 0
        ).groupBy("key", "one_before")
        match_groups = materialize(
            by_position.agg(
                sort_array(collect_list(struct(*unmatched.columns))).alias("records")
            )
        )
        matches.append(match_groups.filter("size(records) = 2").select("records.place"))
        unmatched = match_groups.filter("size(records) = 1").select(inline("records"))
    return reduce(DataFrame.union, matches).selectExpr(
        "place[0] AS base_place", "place[1] AS place"
    )


def find_edits(base: DataFrame, edited: DataFrame, origin: str) -> DataFrame:
    """Diff ``edited`` against ``base`` and flag records that ``moved``. New records get row ids from ``origin``."""
    before = base.selectExpr("place AS base_place", "row_id", "now AS was")
    joined = before.join(match_records(base, edited), "base_place", "left").join(
        edited, "place", "full"
    )
    row_id = coalesce("row_id", build_row_id(origin, col("place.record_no"))).alias(
        "row_id"
    )
    return joined.select(
        row_id,
        "place",
        "was",
        "now",
        expr("place.record_no <> base_place.record_no AS moved"),
    )


def count_edits(edits: DataFrame) -> tuple[int, int]:
    """Return the number of records updated, inserted or deleted, and the number whose record_no changed."""
    return tuple(
        edits.selectExpr(f"count_if({_CHANGED_CONDITION})", "count_if(moved)").first()
    )


def find_missing_origins(edits: DataFrame) -> list[str]:
    """Return the origins (runs and earlier edits) with no rows in the edited files, which may predate them."""
    origin_counts = (
        edits.filter(col("row_id.origin") != INPUT_ORIGIN)
        .groupBy("row_id.origin")
        .agg(count("place").alias("rows"))
    )
    return [row.origin for row in origin_counts.filter("rows = 0").collect()]


def compute_base_distances(
    edited: DataFrame, bases: Mapping[int, DataFrame]
) -> dict[int, int]:
    """Score each candidate base against the edited records. Lower means fewer security runs on only one side."""
    run_key = struct("now.sec_id", "now.run_date", "now.quote_date").alias("run")
    edited_counts = edited.groupBy(run_key).agg(count("*").alias("own"))
    base_runs = reduce(
        DataFrame.union,
        (
            base.select(lit(base_id).alias("base"), run_key)
            for base_id, base in bases.items()
        ),
    )
    joined_counts = (
        base_runs.groupBy("base", "run").count().join(edited_counts, "run", "left")
    )
    distances = dict(
        joined_counts.groupBy("base")
        .agg(expr("sum(count - 2 * least(count, coalesce(own, 0)))"))
        .collect()
    )
    return {base_id: distances.get(base_id, 0) for base_id in bases}


def edits_to_history(edits: DataFrame) -> DataFrame:
    """Convert the edited records to a history in file order. Serves as the merge when the history is unchanged."""
    return to_stored_format(
        edits.filter("place IS NOT NULL").selectExpr(
            "place.record_no AS row_no", "row_id", "now.*"
        )
    )


def merge_edits(history: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to a history that may have changed since their base.

    Only edited fields are updated, and deleted records are removed. Rows absent from the base are left unchanged, and
    rows no longer in the history are not restored. New records are appended after the security's existing rows.
    """
    changes = edits.filter(f"was IS NOT NULL AND {_CHANGED_CONDITION}").select(
        "row_id", "was", "now"
    )
    retained = history.join(changes, "row_id", "left").filter(
        "was IS NULL OR now IS NOT NULL"
    )
    merge_exprs = (
        f"if(was.{name} <=> now.{name}, {name}, now.{name}) AS {name}"
        for name in VALUE_COLUMNS
    )
    retained = retained.selectExpr(
        "struct(false AS added, row_no) AS row_no", "row_id", *merge_exprs
    )
    inserts = edits.filter("was IS NULL").selectExpr(
        "struct(true AS added, place.record_no AS row_no)", "row_id", "now.*"
    )
    return to_stored_format(retained.union(inserts))


def find_orphaned_edits(history: DataFrame, edits: DataFrame) -> DataFrame:
    """Return updated records whose rows are no longer in the history, along with their file positions."""
    updates = edits.filter(
        f"was IS NOT NULL AND now IS NOT NULL AND {_CHANGED_CONDITION}"
    )
    return updates.join(history, "row_id", "left_anti").select("place.*", "now.*")
