"""Test streaming BPE with end-of-word markers against the tokenizers library, and its lookahead against brute force."""

import itertools
import json
import random
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from quotelens.llm import word_bpe
from quotelens.llm.columns import resolve_tokenizer_file
from quotelens.llm.lookahead import MergeList, MergeStream
from quotelens.llm.queries import WORD_TOKENIZER_FILE
from quotelens.llm.word_bpe import StreamingDecoder, StreamingEncoder, WordVocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import get_physical_plan

# Synthetic fragments covering boundary cases of special tokens, contractions, casing and Unicode composition.
BOUNDARY_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "text|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'S",
        "ll",
    ),
    *"'sre!7 \n\x1c\x85\u2003\u0301\u0323\u0338\u1100\u1161\u11a8İΣ中🙂",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_file(WORD_TOKENIZER_FILE)))


@pytest.fixture(scope="module")
def vocabulary():
    return WordVocabulary.load(resolve_tokenizer_file(WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def stream(vocabulary):
    return StreamingEncoder(vocabulary)


def unpack_token_ids(packed_ids):
    return array("i", packed_ids).tolist()


def chunks(items, size):
    return [items[i : i + size] for i in range(0, len(items), size)]


def reference_bpe_merge(merges, tokens):
    for left, right, merged in merges:
        i = 0
        while i < len(tokens):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    token_bytes = {0: b"\0", 1: b"\1", 256: b"\0$", 257: b"\1$"}
    merges = []
    while len(merges) < 2 + seed // 2:
        left, right = rng.choices(list(token_bytes), k=2)
        if (
            b"$" not in token_bytes[left]
            and token_bytes[left] + token_bytes[right] not in token_bytes.values()
        ):
            merges.append((left, right, 512 + len(merges)))
            token_bytes[merges[-1][2]] = token_bytes[left] + token_bytes[right]
    stream = MergeStream(MergeList(range(256), range(256, 512), merges))
    for chunk_size in (1, 1, 3, 500):
        word = bytes(rng.choices([0, 1], [1, rng.randint(1, 6)], k=400))
        actual = b"".join(map(stream.feed, [*chunks(word, chunk_size), b" "]))
        assert unpack_token_ids(actual) == reference_bpe_merge(
            merges, [*word[:-1], 256 + word[-1]]
        )


def test_merge_chain_requires_full_lookahead():
    merges = [(byte, byte + 1, 512 + byte) for byte in reversed(range(9))]
    chain = MergeList(range(256), range(256, 512), merges)
    assert chain.lookahead == 9
    assert (
        chain.apply(bytes(range(9)), ends_word=False)[0]
        != chain.apply(bytes(range(10)), ends_word=False)[0]
    )
    assert MergeList(range(256), range(256, 512), merges[::-1]).lookahead == 1
    with pytest.raises(ValueError, match="before it is made"):
        MergeList(range(256), range(256, 512), [(513, 2, 512), (0, 1, 513)])


def test_long_word_is_streamed_with_bounded_buffer(vocabulary, library):
    word = "".join(random.Random(1).choices("aaeeinorsttlhz", k=30_000))
    stream = MergeStream(vocabulary.merges)
    emitted = b""
    for chunk in chunks(word.encode(), 500):
        emitted += stream.feed(chunk)
        assert len(stream.held) <= stream.max_held < 1000
    assert (
        unpack_token_ids(emitted + stream.feed(b" "))
        == library.encode(word, add_special_tokens=False).ids
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(BOUNDARY_FRAGMENTS) | st.text(max_size=4), max_size=30
    ).map("".join),
    st.integers(1, 20),
)
def test_encoding_matches_library_for_any_text_and_chunk_size(
    stream, library, text, size
):
    actual = b"".join(map(stream.feed, chunks(text, size))) + stream.feed("", last=True)
    assert (
        unpack_token_ids(actual) == library.encode(text, add_special_tokens=False).ids
    )


def test_splitting_and_normalization_match_library_across_unicode_planes(
    stream, library
):
    code_points = itertools.chain(
        range(0xD800), range(0xE000, 0x20000), range(0x20000, 0x110000, 97)
    )
    for chars in chunks(list(map(chr, code_points)), 20_000):
        text = "A".join(chars)
        assert (
            unpack_token_ids(stream.encode(text))
            == library.encode(text, add_special_tokens=False).ids
        )


def test_chunked_decoding_matches_library_and_readable_mode_restores_words(
    vocabulary, library
):
    ids = library.encode(
        "It's  NAÏVE: 42 🦩<|endoftext|>\n中文", add_special_tokens=False
    ).ids
    raw_decoder = StreamingDecoder(vocabulary)
    readable_decoder = StreamingDecoder(vocabulary, readable=True)
    for chunk_size in (1, 2, 100):
        assert "".join(
            raw_decoder.stream(chunks([*ids, 10**6], chunk_size))
        ) == library.decode(ids, skip_special_tokens=False)
        assert (
            "".join(readable_decoder.stream(chunks(ids, chunk_size)))
            == "it 's naïve : 4 2 🦩 <|endoftext|> 中文"
        )
    assert readable_decoder.text([library.token_to_id("ð")]) == "\ufffd"


def test_encodes_and_decodes_edge_case_rows_without_shuffle(spark, vocabulary, library):
    ids_col = word_bpe.encode(col("text"), vocabulary)
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    result_df = docs_df.select(
        "text",
        ids_col.alias("ids"),
        word_bpe.decode(ids_col, vocabulary).alias("decoded"),
    )
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and "Exchange" not in get_physical_plan(
        result_df
    )
    for text, token_ids, decoded in rows:
        assert token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == library.decode(token_ids, skip_special_tokens=False)
    assert documents(spark, []).select(ids_col).collect() == []
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, library.token_to_id("the</w>")],)], "ids array<int>"
    )
    assert invalid_ids_df.select(
        word_bpe.decode(col("ids"), vocabulary, readable=True)
    ).collect() == [("",), ("the",)]


def test_rejects_unsupported_tokenizer(tmp_path):
    with pytest.raises(ValueError, match="word ends"):
        WordVocabulary.load(resolve_tokenizer_file("byte_bpe_50k.json"))
    config = json.loads(
        resolve_tokenizer_file(WORD_TOKENIZER_FILE).read_text(encoding="utf-8")
    )
    (tmp_path / "cased.json").write_text(json.dumps({**config, "normalizer": None}))
    with pytest.raises(ValueError, match="other steps"):
        WordVocabulary.load(tmp_path / "cased.json")
