"""Shared column expressions for the text operators, and row packing helpers that prevent column name collisions."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    lit,
    make_valid_utf8,
    regexp_count,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from quotelens.llm.arrays import iter_text_slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1

# Parquet options for large binary values, which would otherwise produce oversized pages and batches.
LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from a ``tokenizers`` JSON string, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def word_count(text: Column) -> Column:
    """Count the words in a non-null text column."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def id_sort_key(name: str = "doc_id") -> Column:
    """Cast an id column to bigint, replacing null with ``MAX_ID`` so that missing ids sort last."""
    return coalesce(col(name).cast("bigint"), lit(MAX_ID))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply a kernel that returns one value per text, in blocks of about 1 MB. Texts are never split across blocks."""

    def apply_in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_slices(texts):
                yield kernel(texts[block])

    return arrow_udf(apply_in_blocks, result_type)(text)


def row_key(documents: DataFrame) -> Column:
    """Build the ``key`` struct (doc_id, digest), which identifies a distinct row even if ids are null or duplicated."""
    hash_inputs = []
    for name in documents.columns:
        column = col("`" + name.replace("`", "``") + "`")
        hash_inputs += [column.isNull(), column.cast("string")]
    # Match the exact type of a stored key so that a join on it can reuse an earlier shuffle.
    stored_type = (
        f"struct<doc_id: {documents.select('doc_id').dtypes[0][1]}, digest: bigint>"
    )
    return struct("doc_id", xxhash64(*hash_inputs)).cast(stored_type).alias("key")


def pack_rows(df: DataFrame, *working_cols: Column) -> DataFrame:
    """Pack all columns of ``df`` into a ``row`` struct, so that ``working_cols`` can be added without name collisions."""
    return df.select(struct("*").alias("row"), *working_cols)


def unpack_rows(df: DataFrame, *result_cols: Column | str) -> DataFrame:
    """Unpack the ``row`` struct and append ``result_cols``, which replace any columns of the same name."""
    result_names = {name.lower() for name in df.select(*result_cols).columns}
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_names), *result_cols
    )


def distinct_rows(documents: DataFrame) -> DataFrame:
    """Return (row, key) with exact duplicates removed. Each task deduplicates locally before the shuffle."""
    return pack_rows(documents, row_key(documents)).dropDuplicates(["key"])


class RangeSlices:
    """Range partitioning of rows into roughly equal slices by ``key``, a struct of non-null bigints.

    Spark's built-in range partitioning computes all columns twice, once for sampling. This class reads only the key.

    Attributes:
        count: The number of slices, at least 1 and at most the requested count.
        index: A row's slice index, found by binary search.
        tops: An array of each slice's maximum key.
    """

    def __init__(self, df: DataFrame, key: Column, count: int) -> None:
        keys = df.select(key.alias("key"))
        max_keys = (
            keys.repartitionByRange(max(count, 1), "key")
            .groupBy(spark_partition_id())
            .agg(F.max("key"))
        )
        upper_bounds = sorted(bound for _, bound in max_keys.collect())
        literals = ", ".join(
            f"struct({', '.join(f'{value}L' for value in bound)})"
            for bound in upper_bounds
        )
        self.tops = expr(f"array({literals})").cast(
            f"array<{keys.schema['key'].dataType.simpleString()}>"
        )
        self.count = max(len(upper_bounds), 1)
        steps = lit([1 << bit for bit in reversed(range(self.count.bit_length()))])
        self.index = aggregate(
            steps,
            lit(0),
            lambda acc, step: when(
                get(self.tops, acc + step - 1) < key, acc + step
            ).otherwise(acc),
        )
