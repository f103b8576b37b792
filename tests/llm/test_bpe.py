"""Test the BPE transducer against tiktoken and streaming decoding against Python's UTF-8 decoder."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from quotelens.llm import bpe
from quotelens.llm.columns import resolve_tokenizer_file
from quotelens.llm.transducer import START, Transducer, compile_merges
from quotelens.llm.utf8 import Utf8Stream
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(resolve_tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken(name):
    vocabulary = bpe.Vocabulary.load(resolve_tokenizer_file(name))
    rng = random.Random(1)
    tokens = [token.strip() for token in vocabulary.ranks]
    texts = [
        b"".join(rng.choices(tokens, k=6)).decode(errors="ignore") for _ in range(4000)
    ]
    texts += [char * count for char in "a.-= \n0é" for count in range(1, 140)]
    texts += [
        f"a{chr(code)}b {chr(code)}  {chr(code)}'s1"
        for code in [*range(0x3100), *range(0xE000, 0x40000, 17)]
    ]
    assert bpe.Encoder(vocabulary)(pa.array(texts)).to_pylist() == list(
        map(build_tiktoken_encoding(vocabulary).encode_ordinary, texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_overlapping_merges_match_tiktoken_on_all_short_words(seed):
    ranks, rng = dict(BYTE_RANKS), random.Random(seed)
    while len(ranks) < 268:
        encoding = build_tiktoken_encoding(bpe.Vocabulary(ranks, {}))
        tokens = encoding.decode_tokens_bytes(
            encoding.encode_ordinary("".join(rng.choices("ab", k=30)))
        )
        ranks.setdefault(
            b"".join(rng.choice(list(itertools.pairwise(tokens)))), len(ranks)
        )
    ranks[b"cde"] = len(ranks)
    small_vocab = bpe.Vocabulary(ranks, compile_merges(ranks))
    texts = [
        "cde",
        "cdee",
        *(
            "".join(word)
            for size in range(11)
            for word in itertools.product("ab", repeat=size)
        ),
    ]
    assert bpe.Encoder(small_vocab)(pa.array(texts)).to_pylist() == list(
        map(build_tiktoken_encoding(small_vocab).encode_ordinary, texts)
    )


def test_tokens_are_emitted_with_bounded_lookahead_despite_state_eviction(vocabulary):
    word = generate_text(1, 3000).replace(" ", "")
    reference = build_tiktoken_encoding(vocabulary)
    transducer = Transducer(vocabulary.ranks, vocabulary.merges, max_states=50)
    state, ids, pending_bytes = START, [], 0
    for byte in word.encode():
        state, emitted = transducer.feed(state, bytes([byte]))
        ids += unpack_token_ids(emitted)
        pending_bytes += 1 - len(reference.decode_bytes(unpack_token_ids(emitted)))
        assert pending_bytes <= 32
    assert ids + unpack_token_ids(
        transducer.finish(state)
    ) == reference.encode_ordinary(word)


def test_rejects_invalid_merge_ranks():
    with pytest.raises(ValueError, match="ranks before a part"):
        compile_merges({**BYTE_RANKS, b"abc": 256, b"ab": 257})


# These bytes are chosen so that most generated sequences are invalid UTF-8.
@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf1\xf4\xff"
            )
        ).map(bytes)
    )
)
def test_streaming_decode_matches_builtin_for_any_chunking(chunks):
    stream = Utf8Stream()
    assert "".join(map(stream.feed, chunks)) + stream.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_multibyte_character_is_emitted_on_its_last_token(vocabulary):
    ids = [vocabulary.ranks[bytes([byte])] for byte in "a🙂".encode()]
    decoder = bpe.Decoder(vocabulary)
    assert list(decoder.stream([token_id] for token_id in ids)) == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
    ]
    assert decoder.text(ids[:-1]) == "a�"


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary):
    encoded_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "ids", bpe.encode(col("text"), vocabulary)
    )
    round_trip_df = encoded_df.select("text", "ids", bpe.decode(col("ids"), vocabulary))
    rows = round_trip_df.collect()
    reference = build_tiktoken_encoding(vocabulary)
    assert len(rows) == len(EDGE_CASE_ROWS) and "Exchange" not in get_physical_plan(
        round_trip_df
    )
    assert all(
        ids == reference.encode_ordinary(text or "") and decoded == (text or "")
        for text, ids, decoded in rows
    )
    assert round_trip_df.filter("text = 'none such'").count() == 0


def test_handles_null_ids_unknown_ids_and_invalid_utf8(spark, vocabulary):
    invalid_utf8_ids = bpe.encode(expr("string(X'61FF')"), vocabulary)
    id_arrays = [
        expr("array(64, NULL, -1, 50256)"),
        expr("CAST(NULL AS array<int>)"),
        invalid_utf8_ids,
    ]
    assert spark.range(1).select(
        *(bpe.decode(ids, vocabulary) for ids in id_arrays)
    ).first() == ("a" + "�" * 3, "", "a�")
