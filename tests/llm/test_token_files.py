"""Test bit packing against big-integer arithmetic, and token files against the tokenizer output."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quotelens.llm.bit_packing import min_bit_width, pack, unpack
from quotelens.llm.columns import resolve_tokenizer_file
from quotelens.llm.queries import WORD_TOKENIZER_RULES
from quotelens.llm.token_files import TokenFiles, write_token_files
from quotelens.llm.word_cache import WordCache
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    id_order,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


@pytest.mark.parametrize("bits", range(1, 32))
def test_pack_uses_exact_bit_width_and_ranges_round_trip(bits):
    rng = random.Random(bits)
    values = [2**bits - 1, 0, *(rng.getrandbits(bits) for _ in range(41))]
    packed = pack(np.array(values), bits)
    assert packed == sum(value << bits * i for i, value in enumerate(values)).to_bytes(
        (43 * bits + 7) // 8, "little"
    )
    for start, stop in [(0, 43), (0, 0), (7, 9), (8, 16), (42, 43), (43, 43)]:
        assert unpack(packed, bits, start, stop).tolist() == values[start:stop]


def test_bit_width_is_minimal_and_pack_rejects_overflow():
    assert [
        min_bit_width(max_value) for max_value in (0, 1, 31_999, 32_768, 65_535, 65_536)
    ] == [1, 1, 15, 16, 16, 17]
    with pytest.raises(ValueError, match="must fit"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize(("slot_bits", "max_ids"), [(16, 10**6), (3, 500)])
def test_word_cache_matches_tokenizer_regardless_of_cache_size(slot_bits, max_ids):
    reference_tokenizer, cached_tokenizer = (
        Tokenizer.from_file(str(resolve_tokenizer_file("word_bpe_49k.json")))
        for _ in range(2)
    )
    cache = WordCache(cached_tokenizer, WORD_TOKENIZER_RULES, slot_bits, max_ids)
    rng = random.Random(2)
    fragments = [*"   \n\x00.,;!'_<=-sSIJWa7Σ≠̇̊̌ ", "LL", "abcdefg", "z" * 14]
    batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2)]
        for _ in range(1500)
    ]
    for texts in [*batches, ["<|ENDOFTEXT|> A."], ["a<|endoftext|>. A."], [""]]:
        ids, offsets = cache(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "bits"),
    [
        ("word_bpe_49k.json", WORD_TOKENIZER_RULES, 1, 16),
        ("byte_bpe_50k.json", None, 70_000, 17),
    ],
)
def test_files_store_token_ids_in_order_and_support_random_access(
    spark, tmp_path, name, by_word, end_id, bits
):
    rng = random.Random(1)
    path = str(tmp_path / "tokens")
    fragments = [
        " ",
        "\n",
        "́",
        " ",
        "Σ",
        "İ",
        "'",
        "s",
        "ll",
        "7",
        ".",
        "e",
        "<|startoftext|>",
        "\x85",
        "ᄀ",
        "ᅡ",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + n, generate_text(n, 40) + "".join(rng.choices(fragments, k=40)))
            for n in range(200)
        ),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    write_token_files(
        docs_df,
        path,
        resolve_tokenizer_file(name),
        end_id,
        by_word=by_word,
        part_bytes=9000,
        block_tokens=500,
    )

    files = TokenFiles(spark, path)
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    actual = sorted(files.documents().collect(), key=lambda row: row.start)
    expected = [
        (id_, *tokenizer.encode(text or "", add_special_tokens=False).ids, end_id)
        for id_, text in rows
    ]
    token_stream = [token for row in actual for token in row.token_ids]
    assert Counter((row.doc_id, *row.token_ids) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == sorted(
        (id_ for id_, _ in rows), key=id_order
    )
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(len(row.token_ids) for row in actual[:-1]),
    ]
    binary_rows = sorted(
        files.documents(as_bytes=True).select("start", "token_ids").collect()
    )
    assert (
        np.frombuffer(b"".join(ids for _, ids in binary_rows), "<u4").tolist()
        == token_stream
    )
    assert (files.bits, files.n_tokens) == (bits, len(token_stream))

    assert sorted(files.lookup(150, 152).collect()) == [
        row for row in actual if row.doc_id in (150, 151, 152)
    ]
    assert "GreaterThanOrEqual(last_id,150)" in get_physical_plan(
        files.lookup(150, 152)
    )
    chunks = sorted(
        files.tokens(len(token_stream) - 20_001, len(token_stream) - 3).collect()
    )
    assert [token for chunk in chunks for token in chunk.token_ids] == token_stream[
        -20_001:-3
    ]


def test_partitions_by_byte_size_with_duplicate_and_null_ids(spark, tmp_path):
    rows = [
        *((n, "a") for n in range(300)),
        *((id_, generate_text(n, 150)) for id_ in (500, None) for n in range(20)),
    ]
    path = str(tmp_path / "tokens")
    tokenizer_path = resolve_tokenizer_file("word_bpe_49k.json")
    files = write_token_files(
        documents(spark, rows), path, tokenizer_path, 1, part_bytes=8000
    )
    sizes = [
        size
        for _, size in spark.read.parquet(f"{path}/parts")
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    ]
    assert len(sizes) == 5 and max(sizes) < files.n_tokens / 4


def test_empty_input_writes_empty_files_and_existing_path_is_rejected(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        resolve_tokenizer_file("word_bpe_49k.json"),
        1,
    )
    files = write_token_files(*args)
    assert (
        files.n_tokens == files.documents().count() == files.tokens(0, 5).count() == 0
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_files(*args)
