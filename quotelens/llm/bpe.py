"""Byte-level BPE encoding and decoding as column expressions. Neither needs a shuffle."""

from __future__ import annotations

import base64
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Regex, pre_tokenizers

from quotelens.llm.arrays import flat_bytes, list_array, sizes_to_offsets
from quotelens.llm.columns import apply_text_kernel
from quotelens.llm.transducer import Transducer, compile_merges, ids_to_bytes
from quotelens.llm.utf8 import Utf8Stream

# GPT-2 style pre-tokenization pattern, which splits text into pieces before merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NON_LATIN = re.compile(r"[^\x00-\u036F]")
_LETTER_OR_NUMBER = regex.compile(r"[\p{L}\p{N}]")

_MAX_CACHED_PIECES = 300_000
_MAX_CACHED_PIECE_CHARS = 64
_IDS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: merge ranks (which are also the token ids), compiled merges and pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    merges: Mapping[int, tuple[int, int]]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with a base64 token and its rank on each line. Only the driver needs access to the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls(ranks, compile_merges(ranks), pattern)


class _PieceIdCache(dict):
    """Bounded cache of token ids by text piece. Long pieces are encoded but not cached."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self._ranks = vocabulary.ranks
        self._transducer = Transducer(vocabulary.ranks, vocabulary.merges)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        # A piece that is in the vocabulary maps directly to its id, even if no merge sequence produces it.
        ids = (
            ids_to_bytes(self._ranks[data])
            if data in self._ranks
            else self._transducer.encode(data)
        )
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes batches of texts. Each task builds its own transducer lazily, as its texts require."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    @cached_property
    def _ids_of(self) -> Callable[[str], bytes]:
        return _PieceIdCache(self._vocabulary).__getitem__

    def _pieces(self, text: str) -> list[str]:
        """Pre-tokenize a text into the matches of the split pattern.

        The ``regex`` module is fast, but uses a newer Unicode version than the tokenizer libraries and so recognizes
        more letters. Rare texts with a letter or number they might classify differently fall back to ``tokenizers``.
        """
        newer_chars = (
            char
            for char in set(_NON_LATIN.findall(text))
            if unicodedata.ucd_3_2_0.category(char) == "Cn"
        )
        if not any(map(_LETTER_OR_NUMBER.match, newer_chars)):
            return regex.findall(self._vocabulary.pattern, text, concurrent=False)
        splitter = pre_tokenizers.Split(
            Regex(self._vocabulary.pattern), "removed", invert=True
        )
        return [piece for piece, _ in splitter.pre_tokenize_str(text)]

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = [
            b"".join(map(self._ids_of, self._pieces(text or "")))
            for text in texts.to_pylist()
        ]
        return list_array(
            np.frombuffer(b"".join(encoded), "<i4"),
            sizes_to_offsets([len(ids) // 4 for ids in encoded]),
        )


class Decoder:
    """Decodes token ids into text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens = {rank: token for token, rank in vocabulary.ranks.items()}
        self._unknown = max(tokens) + 1
        self._tokens = pa.array(
            [tokens.get(rank, b"\xff") for rank in range(self._unknown + 1)],
            pa.large_binary(),
        )

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the characters completed by each chunk of ids, then U+FFFD if the input ends mid-character."""
        utf8_stream = Utf8Stream()
        for chunk in chunks:
            ids = np.asarray(chunk, dtype=np.int64)
            data, _ = flat_bytes(
                self._tokens.take(
                    np.where((0 <= ids) & (ids < self._unknown), ids, self._unknown)
                )
            )
            yield utf8_stream.feed(data.tobytes())
        yield utf8_stream.finish()

    def text(self, ids: Sequence[int]) -> str:
        """Decode a complete sequence of token ids."""
        return "".join(
            self.stream(
                ids[start : start + _IDS_PER_CHUNK]
                for start in range(0, len(ids), _IDS_PER_CHUNK)
            )
        )


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of token ids. Pre-tokenized pieces are encoded independently, without special tokens.

    Null and empty texts produce no ids. Invalid UTF-8 bytes are encoded as U+FFFD.
    """
    return apply_text_kernel(Encoder(vocabulary), "array<int>", make_valid_utf8(text))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of ids. A null array gives empty text; null or unknown ids and invalid UTF-8 give U+FFFD."""
    decoder = Decoder(vocabulary)

    def decode_batch(id_arrays: pa.Array) -> pa.Array:
        texts = (
            decoder.text(row.values.fill_null(-1).to_numpy()) if row.is_valid else ""
            for row in id_arrays
        )
        return pa.array(texts, pa.string(), size=len(id_arrays))

    return arrow_udf(decode_batch, "string")(ids)
