"""Entry points that run each operator with production parameters on Parquet tables: ``query(spark, data_dir)``.

Results summarize each document with counts and digests, so runs can be compared without the full texts.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, lower, lpad

from quotelens.llm import (
    bpe,
    mixing,
    paragraph_dedup,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    token_files,
    word_bpe,
)
from quotelens.llm.arrays import struct_array
from quotelens.llm.collocations import mine_collocations
from quotelens.llm.columns import resolve_tokenizer_file
from quotelens.llm.spill import SpillConfig
from quotelens.llm.word_cache import WordRules
from quotelens.session import scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
WORD_TOKENIZER_RULES = WordRules(lower_case=True, closing=string.punctuation)
SOURCE_WEIGHTS = mixing.cycled_weights(5, 2, 1)

_REMOVED_BYTES = (
    "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed checks and rules learned from ``labels``."""
    documents = read_table(spark, data_dir, "documents")
    rules = quality.learn_quality_rules(
        documents, read_table(spark, data_dir, "labels")
    )
    return quality.evaluate_quality(documents, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group, linking pairs within Hamming distance 3."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in a mix with source weights cycling through 5, 2, 1 and at most 3 epochs."""
    mix = mixing.mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, min_shards=8
    )
    return mix.usage().withColumn(
        "shards", array_join(col("shards").cast("array<string>"), ",")
    )


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in eight shards of equal row count, clustered by language, source and length."""
    sharded = sharding.hilbert_shards(
        read_table(spark, data_dir, "documents"), ["lang", "source", "n_chars"], 8
    )
    return sharded.selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "curve_index",
    )


def _summarize_round_trip(
    documents: DataFrame, token_ids: Column, decode: Callable[[Sequence[int]], str]
) -> DataFrame:
    def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sequences = [ids.values.to_numpy().astype("<u4") for ids in batch]
            yield struct_array(
                n_tokens=pa.array(map(len, sequences)),
                ids_sha256=pa.array(
                    hashlib.sha256(ids).hexdigest() for ids in sequences
                ),
                decoded_sha256=pa.array(
                    hashlib.sha256(decode(ids).encode()).hexdigest()
                    for ids in sequences
                ),
            )

    # Spark runs chained Arrow UDFs in one worker, so the token ids never leave Python.
    summarize_udf = arrow_udf(
        summarize, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    return documents.select("doc_id", summarize_udf(token_ids).alias("digests")).select(
        "doc_id", "digests.*"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(resolve_tokenizer_file(RANKS_FILE, tokenizer_dir))
    token_ids = bpe.encode(col("text"), vocabulary)
    return _summarize_round_trip(
        read_table(spark, data_dir, "documents"),
        token_ids,
        bpe.Decoder(vocabulary).text,
    )


def word_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's end-of-word BPE token count, with digests of its token ids and decoded text."""
    vocabulary = word_bpe.WordVocabulary.load(
        resolve_tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir)
    )
    token_ids = word_bpe.encode(col("text"), vocabulary)
    return _summarize_round_trip(
        read_table(spark, data_dir, "documents"),
        token_ids,
        word_bpe.StreamingDecoder(vocabulary).text,
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 most cohesive phrases of two to four words that occur at least 30 times."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def repeated_substrings(
    spark: SparkSession, data_dir: str, spill: SpillConfig | None = None
) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that also occur in a document with a smaller id."""
    return suffix_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), spill=spill
    ).selectExpr(
        "doc_id",
        f"length(kept_bytes) + {_REMOVED_BYTES} AS n_bytes",
        f"{_REMOVED_BYTES} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after paragraph deduplication, with the number of bytes and spans removed."""
    return paragraph_dedup.remove_repeated_paragraphs(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "text",
        f"{_REMOVED_BYTES} AS n_removed",
        "bigint(size(removed)) AS n_spans",
    )


def packed_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token files, and read back each document's offset, length and checksum."""
    files = token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        scratch_path(spark, "tokens"),
        resolve_tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir),
        end_id=1,
        by_word=WORD_TOKENIZER_RULES,
    )
    return files.documents(as_bytes=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )
