"""A per-task cache that speeds up tokenizers that encode each word independently. Only cache misses are tokenized."""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from quotelens.llm.arrays import (
    binary_array,
    chain_hashes,
    flat_bytes,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)

# Words passed to the tokenizer never contain whitespace, so a newline can delimit each word's ids.
_SEPARATOR = "\n"
_WORDS_PER_CALL = 128

# A word of up to 15 bytes, plus its length, fits in two 64-bit integers.
_KEY_BYTES = 15
_KEY_MASKS = np.array(
    [divmod(256 ** min(size, _KEY_BYTES) - 1, 2**64) for size in range(_KEY_BYTES + 2)],
    np.uint64,
).T


@dataclass(frozen=True)
class WordRules:
    """Tokenizer behaviour that the caller guarantees, in addition to splitting on whitespace and discarding it.

    Attributes:
        lower_case: Whether the tokenizer lower-cases A to Z.
        closing: ASCII punctuation that starts a new token when it follows a lower-case ASCII letter.
    """

    lower_case: bool = False
    closing: str = ""


class WordCache:
    """Encodes batches of texts through a fixed-size direct-mapped cache, producing the same ids as the tokenizer."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        rules: WordRules,
        slot_bits: int = 22,
        max_ids: int = 10**7,
    ) -> None:
        self._rules = rules
        self._slot_bits = slot_bits
        self._max_ids = max_ids
        self._special = "|".join(
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._tokenizer = tokenizer
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        # Slot layout: two integers for the key, and a third packing the word's offset in ``_ids`` and its token count.
        self._slots = np.zeros((1 << slot_bits, 3), np.uint64)
        self._ids = array("i")

    def _words(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into words. Return the padded bytes, word starts, word sizes and per-text word offsets."""
        # Special tokens are matched verbatim, so split only on whitespace if the batch contains one.
        has_special = (
            self._special
            and pc.any(
                pc.match_substring_regex(texts, self._special, ignore_case=True)
            ).as_py()
        )
        rules = WordRules() if has_special else self._rules
        data, offsets = flat_bytes(texts)
        data = np.pad(data, (0, 16), constant_values=0x20)
        if rules.lower_case:
            # Skip capitals that may precede a combining mark, since upper and lower case can compose differently.
            capitals = np.flatnonzero(data - ord("A") < 26)
            data[capitals[data[capitals + 1] < 0xCC]] |= 0x20
        in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
        continues = np.zeros(len(data) + 1, dtype=bool)
        continues[1:-1] = in_word[1:] & in_word[:-1]
        continues[offsets] = False
        if rules.closing:
            after_letter = 1 + np.flatnonzero(
                (data[:-1] - ord("a") < 26) & (data[1:] - ord("a") >= 26) & in_word[1:]
            )
            continues[
                after_letter[np.isin(data[after_letter], list(rules.closing.encode()))]
            ] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        return (
            data,
            starts,
            np.flatnonzero(in_word & ~continues[1:]) + 1 - starts,
            np.searchsorted(starts, offsets),
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Tokenize words, append their ids to ``_ids``, and return each word's packed offset and token count."""
        encoded = words.cast(pa.string()).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        base_offset = len(self._ids)
        for start in range(0, len(distinct_words), _WORDS_PER_CALL):
            joined = (
                _SEPARATOR.join(distinct_words[start : start + _WORDS_PER_CALL])
                + _SEPARATOR
            )
            self._ids.fromlist(
                self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                    0
                ].ids
            )
        ends = base_offset + np.flatnonzero(
            np.asarray(self._ids[base_offset:])
            == self._tokenizer.token_to_id(_SEPARATOR)
        )
        counts = np.diff(ends, prepend=base_offset - 1) - 1
        return (ends - counts << 32 | counts)[encoded.indices.to_numpy()]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if len(self._ids) > self._max_ids:
            self._slots[:], self._ids = 0, self._ids[:0]
        data, starts, sizes, word_offsets = self._words(texts)
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        capped_sizes = np.minimum(sizes, _KEY_BYTES + 1)
        key_low = uint64_view[starts] & _KEY_MASKS[1][capped_sizes]
        key_high = (
            uint64_view[starts + 8] & _KEY_MASKS[0][capped_sizes]
            | capped_sizes.view(np.uint64) << 56
        )
        slots = (mix64(chain_hashes(key_high, key_low)) >> 64 - self._slot_bits).view(
            np.int64
        )
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, 0] != key_low) | (entries[:, 1] != key_high)
        )

        spans = entries[:, 2].astype(np.int64)
        missed_words = binary_array(
            data[concat_ranges(starts[misses], sizes[misses])],
            sizes_to_offsets(sizes[misses]),
        )
        spans[misses] = self._learn(missed_words)
        inserts = misses[sizes[misses] <= _KEY_BYTES]
        inserts = inserts[np.unique(slots[inserts], return_index=True)[1]]
        self._slots[slots[inserts]] = np.stack(
            [key_low[inserts], key_high[inserts], spans[inserts].view(np.uint64)],
            axis=1,
        )
        counts = spans & 0xFFFFFFFF
        return (
            np.asarray(self._ids)[concat_ranges(spans >> 32, counts)],
            sizes_to_offsets(counts)[word_offsets],
        )
