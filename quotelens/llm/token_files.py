"""Token files: a corpus stored as one stream of bit-packed token ids, with random access by document or position.

A folder contains ``parts`` (data files in doc_id order), ``starts`` (a table of each part's offset in the stream) and
``_manifest.json``, which records the bits per id. The manifest is written last, so a folder without one is an
incomplete write. Each part is a Parquet file with one row per *block* of whole documents:

    part, offset, n_tokens      the block's location within its part
    first_id, last_id           its doc_id range, used for data skipping
    doc_ids, lengths            its documents and their token counts
    packed                      the token ids, packed at the minimum bit width for the vocabulary
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from quotelens.llm.arrays import (
    binary_array,
    iter_slices,
    list_array,
    sizes_to_offsets,
    iter_text_slices,
)
from quotelens.llm.bit_packing import min_bit_width, pack, unpack
from quotelens.llm.columns import (
    LARGE_VALUE_PARQUET_OPTIONS,
    id_sort_key,
    load_tokenizer,
    sanitize_text,
)
from quotelens.llm.word_cache import WordCache, WordRules
from quotelens.operators.ordering import running_totals
from quotelens.session import eager_shuffle_cleanup, materialize
from quotelens.sources.folder import Folder

_MANIFEST = "_manifest.json"
_BLOCK_SCHEMA = "offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, packed binary"

# Parts grow beyond their target size to stay within this limit, which bounds the size of the broadcast part metadata.
_MAX_PARTS = 1 << 20


def _encode_full_texts(
    texts: pa.Array, tokenizer: Tokenizer
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        for text in texts.to_pylist()
    ]
    return np.concatenate(ids), sizes_to_offsets(
        [len(doc_tokens) for doc_tokens in ids]
    )


def _pack_blocks(
    batches: Iterable[pa.RecordBatch],
    model_json: str,
    by_word: WordRules | None,
    end_id: int,
    bits: int,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(model_json)
    encode = (
        WordCache(tokenizer, by_word)
        if by_word
        else partial(_encode_full_texts, tokenizer=tokenizer)
    )
    tokens_written = 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            ids, offsets = encode(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for block in iter_slices(offsets, block_tokens):
                start = offsets[block.start]
                stop = offsets[block.stop]
                list_offsets = [0, block.stop - block.start]
                yield pa.record_batch(
                    {
                        "offset": [tokens_written + start],
                        "n_tokens": [stop - start],
                        "doc_ids": list_array(
                            batch["doc_id"][row_slice][block], list_offsets
                        ),
                        "lengths": list_array(
                            np.diff(offsets[block.start : block.stop + 1]), list_offsets
                        ),
                        "packed": [pack(ids[start:stop], bits)],
                    }
                )
            tokens_written += len(ids)


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], bits: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, packed in zip(*batch.columns):
            offsets = sizes_to_offsets(lengths.values.to_numpy())
            ids = unpack(packed.as_buffer(), bits, 0, offsets[-1])
            ids = (
                binary_array(ids.astype("<u4"), offsets)
                if as_bytes
                else list_array(ids, offsets)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "token_ids": ids,
                }
            )


def _unpack_range(
    batches: Iterable[pa.RecordBatch], bits: int, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            low = max(start - block["start"], 0)
            high = min(stop - block["start"], block["n_tokens"])
            ids = unpack(block["packed"], bits, low, high)
            yield pa.record_batch({"start": [block["start"] + low], "token_ids": [ids]})


class TokenFiles:
    """A reader for a fully written folder of token files.

    Attributes:
        bits: The bit width of a token id.
        n_tokens: The total number of tokens in the stream.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        manifest = json.loads(Folder(spark, path).read_text(_MANIFEST))
        self.bits = manifest["bits"]
        self.end_id = manifest["end_id"]
        self.n_tokens = manifest["n_tokens"]
        self._starts = spark.read.parquet(f"{path}/starts")
        blocks = spark.read.parquet(f"{path}/parts").join(
            broadcast(self._starts), "part"
        )
        self._blocks = blocks.withColumn("start", expr("part_start + offset"))

    def _documents(self, blocks: DataFrame, as_bytes: bool = False) -> DataFrame:
        return blocks.select("start", "doc_ids", "lengths", "packed").mapInArrow(
            partial(_unpack_documents, bits=self.bits, as_bytes=as_bytes),
            f"doc_id bigint, start bigint, token_ids {'binary' if as_bytes else 'array<int>'}",
        )

    def documents(self, *, as_bytes: bool = False) -> DataFrame:
        """Return (doc_id, start, token_ids) for every document, where ``start`` is its token offset in the stream.

        With ``as_bytes``, ids are little-endian uint32 bytes, which Spark transfers much faster than arrays.
        """
        return self._documents(self._blocks, as_bytes)

    def lookup(self, first_id: int, last_id: int) -> DataFrame:
        """Return the ``documents`` in an inclusive doc_id range, reading only the blocks that overlap it."""
        blocks = self._blocks.filter(
            (col("last_id") >= first_id) & (col("first_id") <= last_id)
        )
        return self._documents(blocks).filter(col("doc_id").between(first_id, last_id))

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as (start, token_ids), with one row per overlapping block."""
        part_range = self._starts.selectExpr(
            *(f"max(if(part_start <= {pos}, part, 0))" for pos in (start, stop - 1))
        ).first()
        overlaps = f"greatest(start, {start}) < least(start + n_tokens, {stop})"
        blocks = (
            self._blocks.filter(col("part").between(*part_range))
            .filter(overlaps)
            .select("start", "n_tokens", "packed")
        )
        unpack_range = partial(_unpack_range, bits=self.bits, start=start, stop=stop)
        return blocks.mapInArrow(unpack_range, "start bigint, token_ids array<int>")


def _to_sortable_bytes(keys: pa.StructArray) -> np.ndarray:
    """Encode structs of bigints as byte strings that preserve their sort order."""
    values = np.stack([field.to_numpy() for field in keys.flatten()], axis=1).view(
        np.uint64
    ) ^ np.uint64(1 << 63)
    return values.astype(">u8").view(f"S{values.shape[1] * 8}").ravel()


def _assign_parts(df: DataFrame, part_bytes: int) -> tuple[int, Column]:
    """Return the part count and a part id column, splitting the cumulative size at multiples of the target size."""
    # Identical rows can be written in any order, so break ties by source partition to allow a boundary between them.
    source_partition = spark_partition_id().cast("bigint").alias("origin")
    key = struct(
        id_sort_key().alias("id"), xxhash64("text").alias("digest"), source_partition
    ).alias("key")
    sizes = materialize(
        df.select(key, expr("coalesce(octet_length(text), 0) + 1L AS size"))
    )
    target_size = max(
        part_bytes, (sizes.agg(F.sum("size")).first()[0] or 0) // _MAX_PARTS + 1
    )
    last_rows = running_totals(sizes, [], "key", "size").filter(
        f"weight_before % {target_size} + size >= {target_size}"
    )
    upper_bounds = np.unique(
        _to_sortable_bytes(last_rows.select("key").toArrow()["key"].combine_chunks())
    )

    def find_part(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(upper_bounds, _to_sortable_bytes(keys)), pa.int32()
        )

    return len(upper_bounds) + 1, arrow_udf(find_part, "int")(key)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    *,
    by_word: WordRules | None = None,
    part_bytes: int = 64 << 20,
    block_tokens: int = 1 << 16,
) -> TokenFiles:
    """Tokenize all texts with a ``tokenizers`` file, append ``end_id`` to each, and write them to a new folder.

    Documents are sorted by ascending doc_id, with nulls last and ties broken by text hash. A null or empty text
    produces only ``end_id``, duplicate rows are kept, and other columns are ignored. The texts are shuffled once, and
    each part covers about ``part_bytes`` of text.

    Pass ``by_word`` if the tokenizer encodes words independently. It produces the same ids several times faster.
    """
    spark = documents.sparkSession
    model_json = Path(tokenizer_path).read_text(encoding="utf-8")
    bits = min_bit_width(max(*load_tokenizer(model_json).get_vocab().values(), end_id))
    df = documents.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    part_count, part_id = _assign_parts(df, part_bytes)
    blocks = (
        df.withColumn("part", part_id)
        .repartitionById(part_count, "part")
        .sortWithinPartitions(id_sort_key(), xxhash64("text"))
        .select("doc_id", sanitize_text().alias("text"))
        .mapInArrow(
            lambda batches: _pack_blocks(
                batches, model_json, by_word, end_id, bits, block_tokens
            ),
            _BLOCK_SCHEMA,
        )
        .selectExpr(
            "spark_partition_id() AS part",
            "array_min(doc_ids) first_id",
            "array_max(doc_ids) last_id",
            "*",
        )
    )
    with eager_shuffle_cleanup(spark):
        blocks.write.options(**LARGE_VALUE_PARQUET_OPTIONS).parquet(
            f"{path}/parts", compression="none"
        )

    part_sizes = (
        spark.read.parquet(f"{path}/parts")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_sizes = part_sizes.toArrow().sort_by("part")
    starts = sizes_to_offsets(part_sizes["size"].to_numpy())
    starts_df = spark.createDataFrame(
        pa.table({"part": part_sizes["part"], "part_start": starts[:-1]})
    )
    starts_df.coalesce(1).write.parquet(f"{path}/starts")
    manifest = {"bits": bits, "end_id": end_id, "n_tokens": int(starts[-1])}
    Folder(spark, path).create_text(_MANIFEST, json.dumps(manifest))
    return TokenFiles(spark, path)
