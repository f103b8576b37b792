"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes the full output of
the previous stage. All stages but the last preserve the columns of ``documents``, regardless of their names. Empty
input produces empty output at every stage, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from quotelens.llm.bpe import Vocabulary, encode
from quotelens.llm.columns import (
    WORD_PATTERN,
    pack_rows,
    resolve_tokenizer_file,
    unpack_rows,
)
from quotelens.llm.mixing import mix_sources
from quotelens.llm.paragraph_dedup import remove_repeated_paragraphs
from quotelens.llm.quality import drop_low_quality, learn_quality_rules
from quotelens.llm.queries import RANKS_FILE, SOURCE_WEIGHTS, read_table
from quotelens.llm.simhash import drop_near_duplicates
from quotelens.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality checks or the rules learned from ``labels``.

    Null and empty texts fail the minimum word count. Rows are evaluated independently, so duplicates get equal results.
    """
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster connected by SimHash Hamming distances of at most three.

    Null and empty texts form one cluster. Null ids sort last, and exactly one of any tied or duplicate rows is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicates of earlier paragraphs, and drop documents that are left with no words as a result.

    Null, empty and short texts are unchanged. Among tied or duplicate rows, exactly one keeps a shared paragraph.
    """
    has_removals = size("removed") > 0
    text = col("text")
    deduped_df = remove_repeated_paragraphs(
        pack_rows(docs, col("doc_id"), text)
    ).filter(~has_removals | text.rlike(WORD_PATTERN))
    n_chars = when(has_removals, length(text)).otherwise(col("row.n_chars"))
    return unpack_rows(
        deduped_df.withColumn(
            "row", col("row").withField("text", text).withField("n_chars", n_chars)
        )
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with the weights 5, 2, 1 assigned round-robin. A document appears once per time it is sampled.

    Null is treated as its own source, texts without words are never sampled, and duplicate rows are separate documents.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).rows(with_shard=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its byte-level BPE ``token_ids`` and their count, ``n_tokens``.

    Null and empty texts produce no ids, and no rows are dropped. Existing columns with these names are overwritten.
    """
    encoded_df = docs.withColumn(
        "token_ids",
        encode(col("text"), Vocabulary.load(resolve_tokenizer_file(RANKS_FILE))),
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), in_order=True)
    return docs
