"""Test the full pipeline stage by stage on a corpus with injected defects. The low-quality text is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from quotelens.llm.bpe import Decoder, Vocabulary
from quotelens.llm.columns import resolve_tokenizer_file
from quotelens.llm.queries import RANKS_FILE
from quotelens.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SHARED_PASSAGE = generate_text(99, 60)
CLEAN_ROWS = [
    (100 + n, generate_text(100 + n, 60 + 7 * n), f"source{n % 3}") for n in range(30)
]
LOW_QUALITY_ROWS = [
    (200 + n, generate_text(200 + n, 70).replace(" ", " | "), "source0")
    for n in range(12)
]
DUPLICATE_ROWS = [
    (300, CLEAN_ROWS[5][1], "source1"),
    (301, CLEAN_ROWS[6][1].replace(" ", "  "), "source1"),
]
SHARED_PASSAGE_ROWS = [
    (400 + n, f"{generate_text(400 + n, 90)} {SHARED_PASSAGE}", "source2")
    for n in range(3)
]


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [
        (row[0], int(row in CLEAN_ROWS), 0)
        for row in CLEAN_ROWS[:20] + LOW_QUALITY_ROWS[:9]
    ]
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def texts_of(df):
    return Counter(map(tuple, df.select("doc_id", "text").collect()))


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    input_df = with_conflicting_columns(
        documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                *CLEAN_ROWS,
                *LOW_QUALITY_ROWS,
                *DUPLICATE_ROWS,
                *SHARED_PASSAGE_ROWS,
            ],
        )
    )
    docs_df = input_df = input_df.selectExpr(
        "*", "1 AS kept", "2 AS removed", "3 AS shard"
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df)
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    filtered, doc_deduped, paragraph_deduped, mixed = map(texts_of, results[:-1])

    valid_edge_case_rows = [
        row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 50
    ]
    assert filtered == Counter(
        row[:2]
        for row in [
            *valid_edge_case_rows,
            *CLEAN_ROWS,
            *DUPLICATE_ROWS,
            *SHARED_PASSAGE_ROWS,
        ]
    )
    assert filtered - doc_deduped == Counter(
        [
            (7, generate_text(7, 80)),
            (None, generate_text(7, 80)),
            *(row[:2] for row in DUPLICATE_ROWS),
        ]
    )
    assert doc_deduped - paragraph_deduped == Counter(
        row[:2] for row in SHARED_PASSAGE_ROWS[1:]
    )
    assert paragraph_deduped - doc_deduped == Counter(
        (doc_id, generate_text(doc_id, 90)) for doc_id in (401, 402)
    )
    assert results[2].filter("n_chars <> length(text)").isEmpty()
    assert mixed.keys() <= paragraph_deduped.keys() and all(
        mixed[row[:2]] == 3 for row in CLEAN_ROWS
    )

    decoder = Decoder(Vocabulary.load(resolve_tokenizer_file(RANKS_FILE)))
    assert (
        Counter(
            (row.doc_id, decoder.text(row.token_ids)) for row in results[-1].collect()
        )
        == mixed
    )


def test_empty_corpus_produces_empty_output(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_tokenize_overwrites_conflicting_columns_and_keeps_empty_rows(spark, data_dir):
    docs_df = documents(spark, [(1, None), (2, ""), (3, "a"), (3, "a")]).selectExpr(
        "*", "'x' token_ids", "'y' N_Tokens"
    )
    encoded_df = corpus_pipeline.tokenize(spark, docs_df, data_dir).select(
        "doc_id", "token_ids", "n_tokens"
    )
    assert sorted(encoded_df.collect()) == [
        (1, [], 0),
        (2, [], 0),
        (3, [64], 1),
        (3, [64], 1),
    ]
