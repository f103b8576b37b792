"""BPE with end-of-word markers, as constant-memory streams and column expressions. Neither direction needs a shuffle.

Encoding has three stages, each with a bounded buffer: special token matching and normalisation, word boundary marking,
and merging, which buffers up to the merge list's ``lookahead``. The ``tokenizers`` library is used only for Unicode
normalisation and character classes, so that both implementations use the same Unicode version.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Regex, normalizers, pre_tokenizers

from quotelens.llm.arrays import flat_bytes, list_array, sizes_to_offsets
from quotelens.llm.columns import apply_text_kernel
from quotelens.llm.lookahead import WORD_END, MergeList, MergeStream
from quotelens.llm.utf8 import Utf8Stream

_CONTRACTION = re.compile("'s|'t|'re|'ve|'m|'ll|'d")

# The normalizers and pre-tokenizers that a tokenizer file must declare. Text is lower-cased and split into contractions,
# runs of letters, single digits and runs of other symbols.
_SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": _CONTRACTION.pattern + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_UNSEEN, _SPACE, _LETTER, _DIGIT, _MARK = range(5)
_CHAR_CLASS_PATTERNS = {_SPACE: r"\s", _LETTER: r"\p{L}", _DIGIT: r"\p{N}"}

# Characters of lookbehind and lookahead needed to decide whether a character ends a word.
_BEFORE, _AFTER = 3, 2

# Text below the combining marks (U+0300) is already in NFC and has no context-sensitive lower-casing.
_NON_LATIN = re.compile(r"[^\x00-\u02ff]")

_CHUNK_SIZE = 1 << 16


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 to itself, the rest sequentially from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


def _check_supported(config: Mapping) -> None:
    model = config["model"]
    specials = [token["content"] for token in config["added_tokens"]]
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = {
        "another model than BPE with word ends": model["type"] != "BPE"
        or not model["end_of_word_suffix"],
        "other steps before the merges": (
            normalizer.get("normalizers", []) + pre_tokenizer.get("pretokenizers", [])
            != _SUPPORTED_NORMALIZERS
        ),
        "merge options": any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "a decoder": config["decoder"],
        "special tokens that are not matched as written": any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or token["normalized"]
            for token in config["added_tokens"]
        ),
        "one special token inside another": any(
            token in other for token in specials for other in specials if token != other
        ),
    }
    if any(unsupported.values()):
        raise ValueError(
            f"cannot stream a tokenizer with {', '.join(name for name in unsupported if unsupported[name])}"
        )


@dataclass(frozen=True)
class WordVocabulary:
    """A BPE vocabulary with end-of-word markers.

    Attributes:
        specials: Maps each special token to its id.
        spellings: Maps each id to its token string in the vocabulary file.
        contents: Maps each id to its decoded bytes, with a trailing space if the token ends a word.
    """

    merges: MergeList
    specials: Mapping[str, int]
    spellings: Mapping[int, str]
    contents: Mapping[int, bytes]

    @classmethod
    def load(cls, path: str | Path) -> WordVocabulary:
        """Load a ``tokenizers`` JSON file, ignoring truncation and padding. Executors do not need access to the file.

        Raises ``ValueError`` for an unsupported tokenizer, rather than produce ids that differ from the library's.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        byte_chars = _bytes_to_unicode()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merge_rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        inner_ids, final_ids = (
            [vocab[char + ending] for char in byte_chars] for ending in ("", suffix)
        )
        merges = MergeList(inner_ids, final_ids, merge_rules)

        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        contents = {id_: token.encode() + WORD_END for token, id_ in specials.items()}
        for byte in range(256):
            contents[inner_ids[byte]], contents[final_ids[byte]] = (
                bytes([byte]),
                bytes([byte]) + WORD_END,
            )
        for left, right, id_ in merge_rules:
            contents[id_] = contents[left] + contents[right]
        return cls(
            merges,
            specials,
            {id_: token for token, id_ in (vocab | specials).items()},
            contents,
        )


class _WordBoundaryMarker:
    """Inserts ``WORD_END`` after each word in a stream of normalised text."""

    def __init__(self) -> None:
        self._known = np.zeros(0x110000, np.uint8)
        self._context = " " * _BEFORE

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._known.take(code_points)
        if classes.all():
            return classes
        unseen = np.unique(code_points[classes == _UNSEEN])
        self._known[unseen] = _MARK
        for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
            splitter = pre_tokenizers.Split(
                Regex(f"{pattern}+"), "removed", invert=True
            )
            for run, _ in splitter.pre_tokenize_str("".join(map(chr, unseen))):
                self._known[list(map(ord, run))] = char_class
        return self._known.take(code_points)

    def feed(self, text: str, last: bool) -> bytes:
        """Return the marked text as UTF-8, buffering the lookahead characters unless ``last`` ends the segment."""
        text = self._context + text + " " * (last * (_AFTER + 1))
        emit_end = max(len(text) - _AFTER, _BEFORE)
        self._context = " " * _BEFORE if last else text[emit_end - _BEFORE :]
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        classes = self._kinds(code_points)
        # Whitespace already ends a word, so a marker is needed only between directly adjacent words.
        non_space = classes != _SPACE
        is_end = np.zeros(len(text), dtype=bool)
        is_end[:-1] = (
            non_space[:-1]
            & non_space[1:]
            & ((classes[:-1] != classes[1:]) | (classes[1:] == _DIGIT))
        )
        for match in _CONTRACTION.finditer(text, 1):
            if classes[match.start() - 1] != _MARK:
                is_end[match.start()], is_end[match.end() - 1] = False, True
        unmarked = np.where(non_space, code_points, ord(WORD_END))[_BEFORE:emit_end]
        marked = np.insert(
            unmarked, is_end[_BEFORE:emit_end].nonzero()[0] + 1, ord(WORD_END)
        )
        return marked.astype("<u4").tobytes().decode("utf-32-le").encode()


def _may_compose(char: str) -> bool:
    """Return whether NFC may compose ``char`` with the previous character: a combining mark, Hangul jamo or unassigned."""
    return (
        unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn")
        or "\u1160" <= char <= "\u11ff"
    )


class StreamingEncoder:
    """Encodes text incrementally, producing the same ids regardless of chunk boundaries. Reusable across texts.

    Ids are returned as packed 32-bit integers. The buffer is bounded, except for a contiguous run of combining marks,
    which normalisation has to reorder as a whole.
    """

    def __init__(self, vocabulary: WordVocabulary) -> None:
        self._specials = vocabulary.specials
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self._specials)) or '(?!)'})"
        )
        self._longest_special = max(map(len, self._specials), default=1)
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._held = ""
        self._word_ends = _WordBoundaryMarker()
        self._merges = MergeStream(vocabulary.merges)

    def _ordinary(self, text: str, last: bool) -> bytes:
        normalised = (
            self._normalizer.normalize_str(text)
            if _NON_LATIN.search(text)
            else text.lower()
        )
        return self._merges.feed(self._word_ends.feed(normalised, last))

    def feed(self, chunk: str, last: bool = False) -> bytes:
        """Consume ``chunk`` and return the ids that later input cannot change. If ``last`` is set, flush the rest too."""
        *segments, tail = self._special.split(self._held + chunk)
        emitted = []
        for text, special in zip(segments[::2], segments[1::2]):
            emitted += [
                self._ordinary(text, last=True),
                array("i", [self._specials[special]]).tobytes(),
            ]
        emit_end = len(tail) if last else max(len(tail) - self._longest_special, 0)
        while 0 < emit_end < len(tail) and _may_compose(tail[emit_end]):
            emit_end -= 1
        self._held = tail[emit_end:]
        return b"".join([*emitted, self._ordinary(tail[:emit_end], last)])

    def encode(self, text: str) -> bytes:
        """Encode a complete text to packed token ids."""
        starts = range(0, len(text), _CHUNK_SIZE)
        return b"".join(
            self.feed(text[start : start + _CHUNK_SIZE], last=start == starts[-1])
            for start in starts
        )


class StreamingDecoder:
    """Decodes token ids incrementally. Null and unknown ids are skipped.

    By default the output is the space-separated token strings, matching the ``tokenizers`` library. With ``readable``
    it is the space-separated normalised words.
    """

    def __init__(self, vocabulary: WordVocabulary, readable: bool = False) -> None:
        raw_tokens = {
            id_: token.encode() + WORD_END
            for id_, token in vocabulary.spellings.items()
        }
        pieces = vocabulary.contents if readable else raw_tokens
        self._pieces = pa.array(
            [pieces.get(id_, b"") for id_ in range(max(pieces) + 1)], pa.large_binary()
        )

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the decoded text of each chunk, buffering any incomplete UTF-8 sequence or trailing space."""
        utf8_stream, pending_space = Utf8Stream(), b""
        for chunk in chunks:
            ids = np.asarray(chunk, dtype=np.int64)
            data = (
                pending_space
                + flat_bytes(
                    self._pieces.take(ids[(0 <= ids) & (ids < len(self._pieces))])
                )[0].tobytes()
            )
            pending_space = WORD_END if data.endswith(WORD_END) else b""
            yield utf8_stream.feed(data.removesuffix(WORD_END))
        yield utf8_stream.finish()

    def text(self, ids: Sequence[int]) -> str:
        """Decode a complete sequence of token ids."""
        return "".join(
            self.stream(
                ids[start : start + _CHUNK_SIZE]
                for start in range(0, len(ids), _CHUNK_SIZE)
            )
        )


class _Encoder:
    """Encodes batches of texts using one ``StreamingEncoder`` per task."""

    def __init__(self, vocabulary: WordVocabulary) -> None:
        self._vocabulary = vocabulary

    @cached_property
    def _stream(self) -> StreamingEncoder:
        return StreamingEncoder(self._vocabulary)

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded = [self._stream.encode(text or "") for text in texts.to_pylist()]
        return list_array(
            np.frombuffer(b"".join(encoded), np.int32),
            sizes_to_offsets([len(ids) // 4 for ids in encoded]),
        )


def encode(text: Column, vocabulary: WordVocabulary) -> Column:
    """Encode a text column to arrays of token ids. Special tokens in the text are recognised, but none are added.

    Null, empty or blank text gives an empty array. Invalid UTF-8 is encoded as U+FFFD.
    """
    return apply_text_kernel(_Encoder(vocabulary), "array<int>", make_valid_utf8(text))


def decode(ids: Column, vocabulary: WordVocabulary, readable: bool = False) -> Column:
    """Decode id arrays with ``StreamingDecoder``. A null array gives an empty string, and invalid UTF-8 gives U+FFFD."""
    decoder = StreamingDecoder(vocabulary, readable)

    def decode_batch(id_arrays: pa.Array) -> pa.Array:
        texts = (
            decoder.text(row.values.fill_null(-1).to_numpy()) if row.is_valid else ""
            for row in id_arrays
        )
        return pa.array(texts, pa.string(), size=len(id_arrays))

    return arrow_udf(decode_batch, "string")(ids)
