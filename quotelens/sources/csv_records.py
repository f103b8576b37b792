"""Split CSV files of any size into records, allowing line breaks inside quoted fields.

A task that starts mid-file cannot tell whether it is inside quotes. However, the parser has few possible states at a
line boundary: inside the quoted field at some index, or between records. Each split therefore computes its end state
for every possible start state, a prefix scan over those summaries resolves its actual start state (Ge, Li, Eilebrecht,
Chandramouli and Kossmann, 2019), and its lines are then merged into records. Only a few numbers per line reach Python.

A multiline record starts on a line with an odd number of quotes and ends on the next such line. If those lines do not
form a valid record, each is treated as a separate record, so an unbalanced quote corrupts only its own line.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    explode,
    lit,
    ltrim,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    struct,
    when,
)

from quotelens.session import materialize

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The quantifiers are possessive so that a field of any length is matched without backtracking.
_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:{_OPEN_FIELD_PATTERN}"|[^",]*+)'
_VALID_PREFIX_PATTERN = (
    rf"\A(?:{FIELD_PATTERN},)*+(?:{FIELD_PATTERN}|{_OPEN_FIELD_PATTERN})\z"
)

_LINE_PATTERN = r"[^\r\n]*+(?:\r\n?|\n)"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_SPLIT_KEY = ["file_path", "file_block_start"]

# Sentinel for the first line of a record that started in an earlier split.
_STARTED_IN_EARLIER_SPLIT = -1


def _last_field_index(text: Column, fields: int) -> Column:
    """Return the index of the last field in the record prefix ``text``, or ``fields`` if the prefix is invalid."""
    unquoted = regexp_replace(text, r'"[^"]*+(?:"|\z)', "")
    return when(
        text.rlike(_VALID_PREFIX_PATTERN), regexp_count(unquoted, lit(","))
    ).otherwise(fields)


def _read_annotated_lines(spark: SparkSession, path: str, fields: int) -> DataFrame:
    """Read each line with its terminator, position and parser metadata.

    ``passes`` is the number of field delimiters on the line if it continues a quoted field. For a line with an odd
    number of quotes, ``opens`` is the index of the field left open if the line starts a record.
    """
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    terminated_lines = regexp_extract_all(
        concat("value", lit("\n")), lit(_LINE_PATTERN), 0
    )
    text = rtrim("ended", lit("\r\n"))
    quote_count = regexp_count(text, lit('"'))
    return raw_df.select("_metadata", explode(terminated_lines).alias("ended")).select(
        "ended",
        *(f"_metadata.{name}" for name in _SPLIT_KEY),
        monotonically_increasing_id().alias("line"),
        when(quote_count == 0, 0)
        .otherwise(_last_field_index(concat(lit('"'), text), fields))
        .alias("passes"),
        when(
            quote_count % 2 == 1,
            _last_field_index(ltrim(text, lit(_BYTE_ORDER_MARK)), fields),
        ).alias("opens"),
    )


class _SplitParser:
    """State machine over one split's lines. The state is the open field's index, or ``fields`` between records."""

    def __init__(self, line_stats: pa.Table, fields: int) -> None:
        line_stats = line_stats.sort_by("line")
        self.lines = line_stats["line"].to_numpy()
        self._fields = fields
        delimiter_counts = np.cumsum(line_stats["passes"].to_numpy())
        unbalanced = np.flatnonzero(line_stats["opens"].is_valid().to_numpy())
        self._turns = list(
            zip(
                unbalanced.tolist(),
                delimiter_counts[unbalanced].tolist(),
                line_stats["opens"].drop_null().to_pylist(),
            )
        )
        self._passed = int(delimiter_counts[-1])

    def parse(self, state: int) -> tuple[list[tuple[int, int]], int, int]:
        """Return each valid multiline record's (first, last) line, the open record's first line, and the end state."""
        spans = []
        first = _STARTED_IN_EARLIER_SPLIT
        offset = state
        for line, delimiter_count, open_field in self._turns:
            if offset + delimiter_count == self._fields - 1:
                spans.append((first, line))
                open_field = self._fields
            first, offset = line, open_field - delimiter_count
        return spans, first, min(offset + self._passed, self._fields)


def _summarize_split(line_stats: pa.Table, fields: int) -> pa.Table:
    """For each start state, report whether the incoming record completes, the last record's start and the end state."""
    parser = _SplitParser(line_stats, fields)
    outcomes = []
    for spans, first, state in map(parser.parse, range(fields + 1)):
        start_line = None if first == _STARTED_IN_EARLIER_SPLIT else parser.lines[first]
        outcomes.append(
            {
                "completes": bool(spans) and spans[0][0] == _STARTED_IN_EARLIER_SPLIT,
                "begins": start_line,
                "state": state,
            }
        )
    outcomes_type = pa.list_(
        pa.struct({"completes": pa.bool_(), "begins": pa.int64(), "state": pa.int64()})
    )
    return line_stats.select(_SPLIT_KEY)[:1].append_column(
        "outcomes", pa.array([outcomes], outcomes_type)
    )


def _resolve_split_contexts(summaries: pa.Table) -> pa.Table:
    """Prefix-scan a file's splits to find each one's start state and record, and whether its last record is valid."""
    summaries = summaries.sort_by("file_block_start")
    states = [len(summaries["outcomes"][0]) - 1]
    record_ids = [_STARTED_IN_EARLIER_SPLIT]
    valid_ids = set()
    for outcomes in summaries["outcomes"]:
        outcome = outcomes[states[-1]].as_py()
        if outcome["completes"]:
            valid_ids.add(record_ids[-1])
        states.append(outcome["state"])
        record_ids.append(
            record_ids[-1] if outcome["begins"] is None else outcome["begins"]
        )
    context = {
        "state": states[:-1],
        "record": record_ids[:-1],
        "goes_on": [record_id in valid_ids for record_id in record_ids[1:]],
    }
    return pa.table({**{name: summaries[name] for name in _SPLIT_KEY}, **context})


def _find_multiline_record_lines(
    line_stats: pa.Table, context: pa.Table, fields: int
) -> pa.Table:
    """Map each line of a multiline record to its record ID, which is the ID of the record's first line."""
    parser, (context,) = _SplitParser(line_stats, fields), context.to_pylist()
    spans, last_start, _ = parser.parse(context["state"])
    record_ids = np.full(len(parser.lines), _STARTED_IN_EARLIER_SPLIT)
    for first, last in spans + [(last_start, len(record_ids))] * context["goes_on"]:
        record_ids[max(first, 0) : last + 1] = (
            context["record"]
            if first == _STARTED_IN_EARLIER_SPLIT
            else parser.lines[first]
        )
    return pa.table({"line": parser.lines, "record": record_ids}).filter(
        record_ids != _STARTED_IN_EARLIER_SPLIT
    )


def _merge_multiline_records(lines_df: DataFrame, fields: int) -> DataFrame:
    splits = lines_df.select(*_SPLIT_KEY, "line", "passes", "opens").groupBy(
        *_SPLIT_KEY
    )
    key_schema = "file_path string, file_block_start bigint"
    outcomes_schema = (
        "outcomes array<struct<completes: boolean, begins: bigint, state: bigint>>"
    )
    summaries_df = splits.applyInArrow(
        lambda line_stats: _summarize_split(line_stats, fields),
        f"{key_schema}, {outcomes_schema}",
    )
    context_schema = "state bigint, record bigint, goes_on boolean"
    contexts = (
        summaries_df.groupBy("file_path")
        .applyInArrow(_resolve_split_contexts, f"{key_schema}, {context_schema}")
        .groupBy(*_SPLIT_KEY)
    )
    record_ids_df = splits.cogroup(contexts).applyInArrow(
        lambda line_stats, context: _find_multiline_record_lines(
            line_stats, context, fields
        ),
        "line bigint, record bigint",
    )
    record_ids_df = materialize(record_ids_df)
    sorted_lines = sort_array(collect_list(struct("position", "ended")))
    lines_by_record = lines_df.join(record_ids_df, "line").groupBy("record")
    merged_df = lines_by_record.agg(
        F.min("position").alias("position"),
        array_join(sorted_lines["ended"], "").alias("ended"),
    )
    return (
        lines_df.join(record_ids_df, "line", "left_anti")
        .select("position", "ended")
        .union(merged_df.drop("record"))
    )


def split_records(spark: SparkSession, path: str, fields: int) -> DataFrame:
    """Return ``line_text`` and ``position`` for each record under ``path``. ``fields`` is the expected field count."""
    lines_df = materialize(_read_annotated_lines(spark, path, fields)).withColumn(
        "position", struct(*_SPLIT_KEY, "line")
    )
    records_df = (
        lines_df
        if lines_df.filter("opens IS NOT NULL").isEmpty()
        else _merge_multiline_records(lines_df, fields)
    )
    text = ltrim(rtrim("ended", lit("\r\n")), lit(_BYTE_ORDER_MARK))
    return records_df.select(text.alias("line_text"), "position")
