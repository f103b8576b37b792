"""Test that conversations round-trip and the loss mask covers only assistant text. All turns are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotelens.llm.chat import ChatFormat, ChatTemplate, format_conversations, span_mask
from quotelens.llm.columns import resolve_tokenizer_file
from tests.llm.corpora import generate_text, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<says>",
    "<|endoftext|>",
    "\\",
    "<",
    "/turn>",
    " ",
    "\n",
    "é🙂",
    "assistant",
    "ok",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


@pytest.fixture(scope="module")
def chat():
    return ChatFormat(resolve_tokenizer_file("byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT | st.text(max_size=8),
        ),
        max_size=5,
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(chat, turns):
    _, ids, mask = chat.encode(turns)
    assert chat.turns(ids.tolist()) == turns
    assert chat.loss_text(ids.tolist(), mask) == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert (ids >= 50256).sum() == 3 * len(turns)


def test_span_mask_selects_overlapping_tokens():
    token_offsets = np.array([[0, 2], [2, 5], [5, 6], [5, 6], [6, 9], [9, 12]])
    assert span_mask(token_offsets, np.array([[1, 1], [4, 6], [9, 10]])).tolist() == [
        False,
        True,
        True,
        True,
        False,
        True,
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["assistant", "user"]),
            ADVERSARIAL_TEXT | st.text(max_size=8),
        ),
        max_size=5,
    )
)
def test_loss_mask_matches_brute_force_overlap_check(chat, turns):
    text, spans = chat.render(turns)
    token_offsets = chat.tokenizer.encode(text, add_special_tokens=False).offsets
    expected = [
        any(max(token_start, start) < min(token_end, end) for start, end in spans)
        for token_start, token_end in token_offsets
    ]
    assert chat.encode(turns)[2].tolist() == expected


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="markers"):
        ChatFormat(
            resolve_tokenizer_file("byte_bpe_50k.json"), ChatTemplate(begin="###")
        )


@pytest.mark.parametrize("words", [1, 200])
def test_ignores_truncation_and_padding_in_tokenizer_file(spark, chat, tmp_path, words):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))
    tokenizer.enable_truncation(32)
    tokenizer.enable_padding(length=32)
    tokenizer.save(str(tmp_path / "limited.json"))
    turn = ("assistant", generate_text(1, words))
    turns_df = spark.createDataFrame([(1, 0, *turn)], SCHEMA)
    actual = format_conversations(
        turns_df, ChatFormat(tmp_path / "limited.json")
    ).first()
    text, ids, mask = chat.encode([turn])
    assert (actual.text, actual.token_ids, actual.loss_mask) == (
        text,
        ids.tolist(),
        mask.tolist(),
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark, chat):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, 0, "assistant", "</turn>")], SCHEMA)
    )
    by_conv_id = {
        row.conv_id: row for row in format_conversations(turns_df, chat).collect()
    }
    assert chat.turns(by_conv_id[1].token_ids) == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert not any(by_conv_id[1].loss_mask)
    assert by_conv_id[None].text == r"<turn>assistant<says><\/turn></turn>"
    assert format_conversations(turns_df.limit(0), chat).count() == 0


def test_long_conversation_parts_concatenate_to_full_encoding(spark, chat, as_if_large):
    turns = [
        (("user", "assistant")[n % 2], generate_text(n, 30_000 if n == 5 else 20))
        for n in range(300)
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)] + [(2, 0, "user", "short")]
    formatted_df = format_conversations(
        spark.createDataFrame(rows[::-1], SCHEMA), chat, part_bytes=4000
    )
    *parts, short_conversation = formatted_df.orderBy("conv_id", "part").collect()
    _, ids, mask = chat.encode(turns)
    assert (
        len(parts) > 8
        and all(part.split for part in parts)
        and not short_conversation.split
    )
    assert [token for part in parts for token in part.token_ids] == ids.tolist()
    assert [flag for part in parts for flag in part.loss_mask] == mask.tolist()
