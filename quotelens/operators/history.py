"""Operators for the color history, which holds a few rows per security and whose stored order is significant.

Input histories are ordered by ``row_no``; output histories number each security's rows by ``seq``.
``to_input_format`` converts the latter to the former. The ``row_id`` column, which is stable across versions, is
passed through when present.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    datediff,
    desc_nulls_last,
    expr,
    lag,
    lit,
    map_from_entries,
    min_by,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from quotelens.functions.text import first_matching_label
from quotelens.operators.joins import salted_join
from quotelens.operators.ordering import top_n_per_group, running_totals
from quotelens.session import rows_per_task

RECORD_COLUMNS = (
    "message_id",
    "quote_date",
    "run_date",
    "comment_text",
    "ticker",
    "bid",
    "ask",
    "px",
    "bias",
    "source_name",
    "bias_rank",
)

# Origin of rows that cannot be attributed to a known run or edit.
INPUT_ORIGIN = "input"


def build_row_id(origin: str, *key_parts: Column) -> Column:
    """Build a row id from the row's origin and a key that is unique within that origin."""
    key = concat_ws(" ", *(part.cast("string") for part in key_parts))
    return struct(lit(origin).alias("origin"), key.alias("key"))


def with_row_ids(history: DataFrame) -> DataFrame:
    """Add a ``row_id`` column if the history does not already have one."""
    row_id = build_row_id(INPUT_ORIGIN, col("row_no"), col("sec_id"))
    return (
        history if "row_id" in history.columns else history.withColumn("row_id", row_id)
    )


def with_run_row_ids(new_color: DataFrame, run_id: str) -> DataFrame:
    """Add content-hashed row ids to a run's color, so an edit to a live pick is never applied to its replacement."""
    return new_color.withColumn(
        "row_id",
        build_row_id(f"run {run_id}", xxhash64(*RECORD_COLUMNS), col("sec_id")),
    )


def _passthrough_columns(df: DataFrame) -> list[str]:
    return [name for name in (*RECORD_COLUMNS, "row_id") if name in df.columns]


def to_input_format(stored: DataFrame) -> DataFrame:
    """Convert a job's output history (``seq``) to the input format of the next job (``row_no``)."""
    return stored.select(
        "sec_id", col("seq").cast("long").alias("row_no"), *_passthrough_columns(stored)
    )


def to_stored_format(history: DataFrame) -> DataFrame:
    """Number each security's rows as ``seq`` in ``row_no`` order. The inverse of ``to_input_format``."""
    running_counts = running_totals(
        history.withColumn("_one", lit(1)), ["sec_id"], "row_no", "_one"
    )
    return running_counts.selectExpr(
        "sec_id", "int(weight_before + 1) AS seq", *_passthrough_columns(history)
    )


def _drop_null_sec_ids(history: DataFrame) -> DataFrame:
    return history.filter(col("sec_id").isNotNull())


def recency_order() -> list[Column]:
    """Return the sort order: latest run first, then best rank, then latest quote."""
    return [
        desc_nulls_last("run_date"),
        asc_nulls_last("bias_rank"),
        desc_nulls_last("quote_date"),
    ]


def retention_order() -> list[Column]:
    """Return ``recency_order`` with row_no as tiebreaker. New color has a null row_no, so it wins ties."""
    return [*recency_order(), asc_nulls_first("row_no")]


def count_history_rows(history: DataFrame) -> DataFrame:
    """Count the rows per security, as ``rows_before``."""
    return (
        _drop_null_sec_ids(history)
        .groupBy("sec_id")
        .agg(count("*").alias("rows_before"))
    )


def apply_retention(history: DataFrame, keep: int) -> DataFrame:
    """Retain each security's top ``keep`` rows by run date, rank and quote date, numbered by ``seq``."""
    retained = top_n_per_group(
        _drop_null_sec_ids(history), ["sec_id"], retention_order(), keep, "seq"
    )
    return retained.select("sec_id", "seq", *_passthrough_columns(history))


def select_merge_candidates(history: DataFrame, keep: int) -> DataFrame:
    """Prune a history of any size to the rows that can affect ``merge_color``.

    These are each security's first stored row, which may be flagged stale, and its top ``keep + 1`` rows. Merging
    them gives the same result as merging the full history.
    """
    valid_rows = _drop_null_sec_ids(history)
    top_rows = top_n_per_group(valid_rows, ["sec_id"], retention_order(), keep + 1)
    return top_rows.unionByName(
        top_n_per_group(valid_rows, ["sec_id"], ["row_no"])
    ).distinct()


def prepare_for_merge(history: DataFrame, keep: int) -> DataFrame:
    """Prepare input for ``merge_color``. ``select_merge_candidates`` costs three shuffles, so runs only if needed."""
    oversized_groups = count_history_rows(history).filter(
        col("rows_before") > rows_per_task(history.sparkSession)
    )
    return (
        _drop_null_sec_ids(history)
        if oversized_groups.isEmpty()
        else select_merge_candidates(history, keep)
    )


def append_color(history: DataFrame, new_color: DataFrame) -> DataFrame:
    """Append new color (at most one row per security) to the history. New rows have a null row_no."""
    return history.unionByName(new_color, allowMissingColumns=True)


def flag_stale(appended: DataFrame, keep: int, lag_days: int) -> DataFrame:
    """Add ``stale``, true for a security's first stored row if it has at least ``keep`` and new color duplicates it.

    A row is duplicated if price and rank match and it was stored on the same day or exactly ``lag_days`` earlier.
    """
    ordered_window = Window.partitionBy("sec_id").orderBy(asc_nulls_first("row_no"))
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_color = lag(
        when(col("row_no").isNull(), struct("px", "bias_rank", "run_date"))
    ).over(ordered_window)
    is_stale = (
        (count("row_no").over(unbounded_window) >= keep)
        & (new_color["px"] == col("px"))
        & (new_color["bias_rank"] == col("bias_rank"))
        & datediff(new_color["run_date"], "run_date").isin(0, lag_days)
    )
    return appended.withColumn("stale", coalesce(is_stale, lit(False)))


def merge_color(
    history: DataFrame, new_color: DataFrame, keep: int, lag_days: int
) -> DataFrame:
    """Merge new color into ``history``, which must have few rows per security (from a run or ``prepare_for_merge``)."""
    return apply_retention(
        flag_stale(append_color(history, new_color), keep, lag_days).filter(
            "NOT stale"
        ),
        keep,
    )


def merge_audit(
    history: DataFrame, new_color: DataFrame, keep: int, lag_days: int
) -> DataFrame:
    """Report each stored row's merge outcome as ``fate``: NO_ID, STALE, TRIMMED, or KEPT at position ``new_seq``."""
    flagged = flag_stale(
        append_color(select_merge_candidates(history, keep), new_color), keep, lag_days
    )
    seq = row_number().over(
        Window.partitionBy("sec_id").orderBy("stale", *retention_order())
    )
    is_retained = ~col("stale") & (col("seq") <= keep) & col("row_no").isNotNull()
    outcomes = (
        flagged.withColumn("seq", seq)
        .groupBy("sec_id")
        .agg(
            F.max(when(col("stale"), col("row_no"))).alias("stale_row"),
            map_from_entries(
                collect_list(when(is_retained, struct("row_no", "seq")))
            ).alias("kept_rows"),
            F.max(when(col("row_no").isNull(), col("px"))).alias("new_px"),
        )
        .join(count_history_rows(history), "sec_id")
    )
    row_keys = history.select("row_no", "sec_id")
    new_seq = try_element_at("kept_rows", col("row_no"))
    status = first_matching_label(
        {"STALE": col("row_no") == col("stale_row"), "KEPT": new_seq.isNotNull()},
        "TRIMMED",
    )
    return (
        salted_join(
            _drop_null_sec_ids(row_keys),
            outcomes,
            ["sec_id"],
            "inner",
            spread_by="row_no",
        )
        .select(
            "row_no",
            "sec_id",
            status.alias("fate"),
            new_seq.alias("new_seq"),
            "rows_before",
            "new_px",
        )
        .unionByName(
            row_keys.filter("sec_id IS NULL").withColumn("fate", lit("NO_ID")),
            allowMissingColumns=True,
        )
    )


def _current_color() -> Column:
    return struct(
        "comment_text",
        "px",
        "message_id",
        "bias",
        "source_name",
        col("run_date").alias("quote_date"),
    )


def _last_color() -> Column:
    return expr("struct(px AS last_color, bias AS last_bias, run_date AS last_date)")


def get_current_and_last_color(history: DataFrame, pricing_date: date) -> DataFrame:
    """Return one row per security, combining its first row stored on the pricing date and its first from another run.

    Other runs include later ones, so a backdated sheet can show color that did not exist on its pricing date.
    """
    is_current = col("run_date").eqNullSafe(pricing_date)
    return (
        _drop_null_sec_ids(history)
        .groupBy("sec_id")
        .agg(
            min_by(_current_color(), when(is_current, col("row_no"))).alias("current"),
            min_by(_last_color(), when(~is_current, col("row_no"))).alias("last"),
        )
        .select("sec_id", "current.*", "last.*")
    )


def with_first_row_per_run(securities: DataFrame, history: DataFrame) -> DataFrame:
    """Add a ``runs`` array holding each security's first history row per run date, in stored order.

    The date range bounds the array size. It holds all that ``get_current_and_last_color`` needs for any pricing date.
    """
    run_struct = struct(
        "row_no", _current_color().alias("current"), _last_color().alias("last")
    )
    first_rows = top_n_per_group(
        _drop_null_sec_ids(history), ["sec_id", "run_date"], ["row_no"]
    )
    runs = first_rows.groupBy("sec_id").agg(
        sort_array(collect_list(run_struct)).alias("runs")
    )
    return securities.join(runs, "sec_id", "left")


def color_on_market_date(df: DataFrame) -> DataFrame:
    """Replace ``runs`` with the columns of ``get_current_and_last_color``, using market_date as the pricing date."""
    return (
        df.selectExpr(
            "*",
            "get(filter(runs.current, color -> color.quote_date = market_date), 0) AS _current",
            "get(runs, if(runs[0].last.last_date = market_date, 1, 0)).last AS _last",
        )
        .select(*df.columns, "_current.*", "_last.*")
        .drop("runs")
    )
