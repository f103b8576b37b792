"""CSV import and export for color history files and sheets delivered to downstream systems."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_substr,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import DateType

from quotelens.functions.dates import check_date_style, format_date, parse_date
from quotelens.functions.text import (
    blank_to_null,
    first_matching_label,
    format_plain_number,
)
from quotelens.operators.ordering import number_rows
from quotelens.session import NO_CHECKSUM_FILES, materialize
from quotelens.sources.csv_records import FIELD_PATTERN, split_records
from quotelens.sources.folder import Folder

# History file header. DATE is the quote date and Date2 is the run date.
HISTORY_HEADER = "MESSAGE_ID,DATE,Note1,Note2,Comments,Ticker,Cusip,Date2,Level,Bid,Ask,Level2,Px,BIAS,SOURCE,Rank".split(
    ","
)
_HISTORY_SCHEMA = ", ".join(f"`{name}` string" for name in HISTORY_HEADER)

_VALID_RECORD_PATTERN = (
    rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(HISTORY_HEADER) - 1}}}\z"
)
_HEADER_PATTERN = rf'\A("?){HISTORY_HEADER[0]}\1(?:,|\z)'
_PRICE_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_EXPORT_OPTIONS = {**_DIALECT, "header": "true", "encoding": "UTF-8", "lineSep": "\n"}
_EXPORT_MARKER = "_QUOTELENS_EXPORT"


def read_lines(spark: SparkSession, path: str, date_style: str) -> DataFrame:
    """Read each line under ``path`` as (file_name, date_style, line_text), with a ``position`` in file order.

    A folder named ``*.csv`` is treated as one multi-part file. Files are split across tasks, so they can be any size.
    """
    line_id = monotonically_increasing_id().alias("line")
    position = struct(
        "_metadata.file_path", "_metadata.file_block_start", line_id
    ).alias("position")
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        col("value").alias("line_text"), position
    )
    return _with_file_metadata(lines, date_style)


def read_records(spark: SparkSession, path: str, date_style: str) -> DataFrame:
    """Read like ``read_lines``, but allow line breaks in quoted fields. Files are still split across tasks."""
    return _with_file_metadata(
        split_records(spark, path, len(HISTORY_HEADER)), date_style
    )


def _with_file_metadata(lines: DataFrame, date_style: str) -> DataFrame:
    encoded_name = regexp_substr(
        col("position.file_path"), lit(r"(?i)[^/]+\.csv(?=/part-[^/]*\z)|[^/]+\z")
    )
    return lines.select(
        url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name"),
        lit(check_date_style(date_style)).alias("date_style"),
        "line_text",
        "position",
    )


def parse_history(lines: DataFrame) -> DataFrame:
    """Parse each line and add the typed history columns, skipping headers and empty lines.

    Dates are parsed day first when ``date_style`` is EU, and month first otherwise. An unparseable quote date, bid,
    ask or rank becomes null, since the pricing sheet does not require them.

    Invalid lines get a ``problem`` (FIELDS, DATE or PRICE) and null values. Lines are validated before parsing
    because Spark's CSV reader pads short records and accepts unescaped quotes. Message IDs remain strings.
    """
    line = col("line_text")
    records = lines.filter((line != "") & ~line.rlike(_HEADER_PATTERN)).withColumn(
        "fields",
        when(
            line.rlike(_VALID_RECORD_PATTERN), from_csv(line, _HISTORY_SCHEMA, _DIALECT)
        ),
    )
    return _with_typed_values(records)


def _with_typed_values(records: DataFrame) -> DataFrame:
    """Replace the ``fields`` struct (null for malformed records) with ``problem`` and the typed columns."""
    raw = {name: blank_to_null(col("fields")[name]) for name in HISTORY_HEADER}

    def parse_date_field(name: str) -> Column:
        return when(col("date_style") == "EU", parse_date(raw[name], "EU")).otherwise(
            parse_date(raw[name], "US")
        )

    values = {
        "message_id": raw["MESSAGE_ID"],
        "comment_text": raw["Comments"],
        "sec_id": raw["Cusip"],
        "run_date": parse_date_field("Date2"),
        "px": raw["Px"].try_cast("double"),
        "bias": raw["BIAS"],
        "source_name": raw["SOURCE"],
        "quote_date": parse_date_field("DATE"),
        "ticker": raw["Ticker"],
        "bid": raw["Bid"].try_cast("double"),
        "ask": raw["Ask"].try_cast("double"),
        "bias_rank": raw["Rank"].try_cast("int"),
    }
    problem_conditions = {
        "FIELDS": col("fields").isNull(),
        "DATE": raw["Date2"].isNotNull() & values["run_date"].isNull(),
        "PRICE": ~raw["Px"].rlike(_PRICE_PATTERN),
    }
    is_valid = col("problem").isNull()
    passthrough_columns = records.drop("fields").columns
    return records.withColumn(
        "problem", first_matching_label(problem_conditions)
    ).select(
        *passthrough_columns,
        "problem",
        *(when(is_valid, value).alias(name) for name, value in values.items()),
    )


def parse_exported_history(records: DataFrame, date_style: str) -> DataFrame:
    """Parse the output of ``export_history_csv`` like ``parse_history``, preserving ``record_no`` and ``file``.

    The records were read back from the files and are already split into fields, so only the values need parsing.
    """
    name_pairs = zip(
        records.drop("record_no", "file").columns, HISTORY_HEADER, strict=True
    )
    fields = struct(
        *(col(name).cast("string").alias(header) for name, header in name_pairs)
    ).alias("fields")
    nested = records.select(
        "record_no", "file", lit(date_style).alias("date_style"), fields
    )
    return _with_typed_values(
        nested.filter(~col("fields")[HISTORY_HEADER[0]].eqNullSafe(HISTORY_HEADER[0]))
    )


def as_history(
    parsed: DataFrame, order_by: Sequence[Column | str] = ("position",)
) -> DataFrame:
    """Convert the valid parsed lines to history rows, assigning ``row_no`` in the given order."""
    return number_rows(
        parsed.filter(col("problem").isNull()).drop("problem", "line_text"),
        order_by,
        "row_no",
    )


def is_valid_export_target(target: Folder) -> bool:
    """Return whether ``target`` is empty or contains a previous export."""
    return not target.names() or (target / _EXPORT_MARKER).exists()


def export_csv(
    df: DataFrame, path: str, headers: Sequence[str], date_style: str
) -> DataFrame:
    """Overwrite the folder ``path`` with ``df`` as CSV files with headers, and read the files back.

    Files are fully written to a staging folder before it replaces the target. The previous export is archived under
    ``<path>.earlier``, and a non-empty folder that is not an export is never overwritten. Dates are returned as
    formatted strings.
    """
    check_date_style(date_style)
    spark = df.sparkSession
    target = Folder(spark, path)
    if not is_valid_export_target(target):
        raise FileExistsError(
            f"{target.path} holds files that are not an earlier export"
        )

    date_columns = [
        column.name for column in df.schema if column.dataType == DateType()
    ]
    formatted = df.withColumns(
        {name: format_date(col(name), date_style) for name in date_columns}
    )
    staging = Folder(spark, f"{target.path}.draft-{uuid.uuid4().hex}")
    formatted.toDF(*headers).write.options(**_EXPORT_OPTIONS, **NO_CHECKSUM_FILES).csv(
        staging.path
    )
    staging.create_text(_EXPORT_MARKER, date_style)
    if target.exists():
        archive = Folder(spark, f"{target.path}.earlier")
        target.move_to(
            archive / f"{len(archive.names()) + 1:06d}-{uuid.uuid4().hex[:8]}"
        )
    staging.move_to(target)
    return (
        spark.read.schema(formatted.schema)
        .options(**_EXPORT_OPTIONS, multiLine=True)
        .csv(target.path)
    )


def export_sorted_csv(
    df: DataFrame, path: str, headers: Sequence[str], date_style: str = "US"
) -> DataFrame:
    """Export sorted rows with ``export_csv``, adding ``file`` and ``record_no`` to the result.

    Records are numbered consecutively across files, in file name order.
    """
    records = export_csv(df, path, headers, date_style)
    indexed = records.selectExpr(
        "*", "_metadata.file_name AS file", "monotonically_increasing_id() AS _line"
    )
    # Each file is read by a single task, so its line IDs are consecutive and only need a per-file offset.
    indexed = materialize(indexed, in_order=True)
    files = sorted(
        indexed.groupBy("file")
        .agg(F.min("_line").alias("first"), count("*").alias("size"))
        .collect()
    )
    starts = itertools.accumulate((stats.size for stats in files), initial=1)
    offsets = [
        {"file": stats.file, "_shift": start - stats.first}
        for stats, start in zip(files, starts)
    ]
    offsets = pa.Table.from_pylist(
        offsets, pa.schema({"file": pa.string(), "_shift": pa.int64()})
    )
    with_offsets = indexed.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "file"
    )
    return with_offsets.select(
        expr("_line + _shift AS record_no"), *records.columns, "file"
    )


def export_history_csv(history: DataFrame, path: str, date_style: str) -> DataFrame:
    """Export ``history`` with ``export_sorted_csv``, in the layout that analysts edit and ``parse_history`` reads.

    Prices are returned as formatted strings.
    """
    null_string = lit(None).cast("string")
    px = format_plain_number(col("px"))
    bid, ask = (format_plain_number(col(name)).alias(name) for name in ("bid", "ask"))
    notes = [null_string.alias("note1"), null_string.alias("note2"), "comment_text"]
    prices = [px.alias("level1"), bid, ask, px.alias("level2"), px.alias("px")]
    provenance = ["bias", "source_name", "bias_rank"]
    fields = [
        "message_id",
        "quote_date",
        *notes,
        "ticker",
        "sec_id",
        "run_date",
        *prices,
        *provenance,
    ]
    return export_sorted_csv(history.select(fields), path, HISTORY_HEADER, date_style)
