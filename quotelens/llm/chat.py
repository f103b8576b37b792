"""Chat formatting: tokenize conversations and build a loss mask that covers exactly the assistant's messages.

Each conversation is rendered in full and encoded once, so the token ids match those a model sees at inference. The mask
is computed by intersecting the character spans of the turns with those of the tokens.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
)
from tokenizers import AddedToken, Encoding

from quotelens.llm.arrays import BLOCK_BYTES, iter_slices, list_array, sizes_to_offsets
from quotelens.llm.columns import load_tokenizer, sanitize_text
from quotelens.operators.joins import broadcast_if_small
from quotelens.operators.ordering import running_totals
from quotelens.session import materialize

Turn = tuple[str, str]

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``begin``, role, ``separator``, text, ``end``. Each marker is a single special token."""

    begin: str = "<turn>"
    separator: str = "<says>"
    end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)


class _TokenSpans(Sequence):
    """A lazy view of an encoding's character offsets, since a binary search reads only a few of them."""

    def __init__(self, encoding: Encoding) -> None:
        self._encoding = encoding

    def __len__(self) -> int:
        return len(self._encoding)

    def __getitem__(self, index: int) -> tuple[int, int]:
        if (span := self._encoding.token_to_chars(index)) is None:
            raise IndexError(index)
        return span


def span_mask(token_spans: Sequence[tuple[int, int]], spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that overlap any span. Both inputs are sorted (start, end) pairs, end exclusive."""
    mask = np.zeros(len(token_spans), dtype=bool)
    for start, end in spans.tolist():
        if start < end:
            first_token = bisect_right(token_spans, start, key=itemgetter(1))
            mask[
                first_token : bisect_left(
                    token_spans, end, first_token, key=itemgetter(0)
                )
            ] = True
    return mask


class ChatFormat:
    """A chat template paired with a ``tokenizers`` tokenizer, to which its markers are added as special tokens.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of any
    marker or other special token. This is reversible, and prevents a text from ending its turn or injecting another.
    """

    def __init__(
        self, tokenizer_path: str | Path, template: ChatTemplate = ChatTemplate()
    ) -> None:
        self.template = template
        self.tokenizer = load_tokenizer(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        markers = (template.begin, template.separator, template.end)
        self.tokenizer.add_special_tokens(
            [AddedToken(marker, normalized=False, special=True) for marker in markers]
        )
        special_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
            if token.special
        ]
        has_unescapable_token = any(
            len(token) < 2 or "\\" in token or token[0] in token[1:]
            for token in special_tokens
        )
        if has_unescapable_token or len(set(markers)) < len(markers):
            raise ValueError(
                "markers must differ, have several characters but no backslash, and use their first once"
            )
        token_start_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        )
        self._needs_backslash = re.compile(rf"\\|{token_start_pattern}")
        self._turn = re.compile("(.*?)".join(map(re.escape, markers)), re.DOTALL)

    def escape(self, text: str) -> str:
        """Escape backslashes and special tokens in ``text``."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return _ESCAPED.sub(r"\1", text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, np.ndarray]:
        """Return the formatted conversation and the character spans of the texts to train on."""
        segments, spans, position = [], [], 0
        for role, text in turns:
            header = self.template.begin + self.escape(role) + self.template.separator
            body = self.escape(text)
            if role in self.template.trained_roles:
                spans.append(
                    (position + len(header), position + len(header) + len(body))
                )
            segments += [header, body, self.template.end]
            position += len(header) + len(body) + len(self.template.end)
        return "".join(segments), np.array(spans, dtype=np.int64).reshape(-1, 2)

    def encode(self, turns: Iterable[Turn]) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the formatted conversation, its token ids and its loss mask."""
        text, spans = self.render(turns)
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        token_spans = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2)
        return (
            text,
            np.array(encoding.ids, dtype=np.int32),
            span_mask(token_spans, spans),
        )

    def turns(self, ids: Sequence[int]) -> list[Turn]:
        """Decode token ids into (role, text) turns."""
        text = self.tokenizer.decode(ids, skip_special_tokens=False)
        return [
            (self.unescape(role), self.unescape(body))
            for role, body in self._turn.findall(text)
        ]

    def loss_text(self, ids: Sequence[int], mask: Sequence[bool]) -> str:
        """Return the unescaped text of the tokens selected by the loss mask."""
        trained_ids = np.compress(mask, ids).tolist()
        return self.unescape(
            self.tokenizer.decode(trained_ids, skip_special_tokens=False)
        )


def _format_turns(turns: DataFrame, chat: ChatFormat, *, split: bool) -> DataFrame:
    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_slices(
                sizes_to_offsets(batch["size"].to_numpy()), BLOCK_BYTES
            ):
                conversations = batch["turns"][block].to_pylist()
                texts, ids, masks = zip(
                    *(
                        chat.encode((turn["role"], turn["text"]) for turn in conv)
                        for conv in conversations
                    )
                )
                offsets = sizes_to_offsets(list(map(len, ids)))
                ids, masks = (
                    list_array(np.concatenate(arrays), offsets)
                    for arrays in (ids, masks)
                )
                columns = {"text": texts, "token_ids": ids, "loss_mask": masks}
                yield pa.record_batch(
                    {
                        "conv_id": batch["conv_id"][block],
                        "part": batch["part"][block],
                        **columns,
                    }
                )

    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    parts = turns.groupBy(col("key.conv_id").alias("conv_id"), "part").agg(
        sorted_turns, F.sum("size").alias("size")
    )
    id_type = parts.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, part bigint, text string, token_ids array<int>, loss_mask array<boolean>"
    return parts.mapInArrow(encode_batches, schema).withColumn("split", lit(split))


def format_conversations(
    conversations: DataFrame, chat: ChatFormat, part_bytes: int = 1 << 20
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to (conv_id, part, text, token_ids, loss_mask, split).

    Each conversation produces one row with ``part`` 0. A conversation larger than ``part_bytes`` is instead ``split``
    at turn boundaries into rows with increasing part numbers, without being collected in full. No token spans a marker,
    so concatenating the parts gives exactly the same result as encoding the whole conversation.

    Rows are ordered by turn (nulls last), then by role and text; duplicate rows are kept. A null role or text is
    treated as empty, and all rows with a null conv_id form one conversation. Other columns are ignored.
    """
    role = sanitize_text("role").alias("role")
    text = sanitize_text().alias("text")
    turns = conversations.select(
        struct(col("conv_id").alias("conv_id")).alias("key"),
        struct(
            col("turn").isNull().alias("unnumbered"),
            col("turn").alias("number"),
            role,
            text,
        ).alias("turn"),
        (
            octet_length(role).cast("bigint")
            + octet_length(text)
            + len(chat.render([("", "")])[0])
        ).alias("size"),
    )
    oversized = materialize(
        turns.groupBy("key")
        .agg(F.sum("size").alias("total"))
        .filter(col("total") > part_bytes)
    )
    oversized_count = oversized.count()
    if not oversized_count:
        return _format_turns(turns.withColumn("part", expr("0L")), chat, split=False)
    oversized = broadcast_if_small(oversized, oversized_count)
    unsplit_turns = turns.join(oversized, "key", "left_anti").withColumn(
        "part", expr("0L")
    )
    split_turns = running_totals(
        turns.join(oversized, "key", "left_semi"), ["key"], "turn", "size"
    )
    split_turns = split_turns.withColumn(
        "part", expr(f"weight_before DIV {part_bytes}")
    )
    return _format_turns(unsplit_turns, chat, split=False).unionByName(
        _format_turns(split_turns, chat, split=True)
    )
