"""Streaming byte-pair encoding (BPE) with a buffer bounded by the lookahead that the merge list requires.

When a text and one of its prefixes are encoded merge by merge, their tokens match up to a boundary that starts at the
end of the prefix. A merge (u, v) can move that boundary back only by the token u just before it, and only if v starts
with the most recently invalidated token. Future input can therefore affect only the bytes covered by the longest such
chain of merges in increasing rank, the *sufficient lookahead* (after Berglund and van der Merwe, 2023). A token that
ends earlier is stable, and since no merge crosses its end, encoding can restart there.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterable, Sequence
from functools import lru_cache

WORD_END = b" "

_MAX_CACHED_WORDS = 1 << 18
_MAX_CACHED_WORD_BYTES = 48

# Long words are encoded in windows of this many lookaheads; the last lookahead is re-encoded in the next window.
_LOOKAHEADS_PER_WINDOW = 8

_ID_BITS = 32
_ID_MASK = (1 << _ID_BITS) - 1


class MergeList:
    """Ranked BPE merge rules. Each token must be defined exactly once, from previously defined tokens.

    Attributes:
        lookahead: Number of bytes after a token that are sufficient to guarantee it is stable.
        sizes: Length in bytes of each token, keyed by token id.
    """

    def __init__(
        self,
        byte_ids: Sequence[int],
        last_byte_ids: Sequence[int],
        merges: Iterable[tuple[int, int, int]],
    ) -> None:
        """Initialize from the 256 word-internal and word-final byte ids and (left, right, merged) ids in rank order."""
        self._byte_ids = byte_ids
        self._last_byte_ids = last_byte_ids
        self.sizes = dict.fromkeys([*byte_ids, *last_byte_ids], 1)
        # Rank by pair, shifted to leave the low bits free for a position, and merged token id by rank.
        self._ranks: dict[int, int] = {}
        self._merged: list[int] = []
        left_child, lookahead_by_token = {}, {}
        for rank, (left, right, merged) in enumerate(merges):
            if (
                merged in self.sizes
                or left not in self.sizes
                or right not in self.sizes
            ):
                raise ValueError(
                    f"merge {rank} makes a token twice or uses one before it is made"
                )
            chain_bytes, prefix = 0, right
            while prefix is not None:
                chain_bytes = max(chain_bytes, lookahead_by_token.get(prefix, 0))
                prefix = left_child.get(prefix)
            lookahead_by_token[left] = max(
                lookahead_by_token.get(left, 0), chain_bytes + self.sizes[left]
            )
            left_child[merged], self.sizes[merged] = (
                left,
                self.sizes[left] + self.sizes[right],
            )
            self._ranks[left << _ID_BITS | right] = rank << _ID_BITS
            self._merged.append(merged)
        self.lookahead = max(lookahead_by_token.values(), default=0)

    def apply(self, data: bytes, ends_word: bool) -> list[int]:
        """Encode ``data`` as token ids, applying the lowest-rank merge first and breaking ties left to right."""
        tokens: list[int | None] = [self._byte_ids[byte] for byte in data]
        if ends_word and data:
            tokens[-1] = self._last_byte_ids[data[-1]]
        get_rank = self._ranks.get
        sizes = self.sizes
        end = len(tokens)
        pair_ranks = (
            get_rank(left << _ID_BITS | right)
            for left, right in zip(tokens, tokens[1:])
        )
        heap = sorted(
            [rank | pos for pos, rank in enumerate(pair_ranks) if rank is not None]
        )
        while heap:
            entry = heapq.heappop(heap)
            pos, merged = entry & _ID_MASK, self._merged[entry >> _ID_BITS]
            if tokens[pos] is None:
                continue
            # Skip stale entries. Tokens only grow, so the pair is still valid if exactly two tokens cover its span.
            right_pos = pos + sizes[tokens[pos]]
            next_pos = pos + sizes[merged]
            if (
                right_pos >= next_pos
                or right_pos + sizes[tokens[right_pos]] != next_pos
            ):
                continue
            tokens[pos], tokens[right_pos] = merged, None
            if (
                next_pos < end
                and (rank := get_rank(merged << _ID_BITS | tokens[next_pos]))
                is not None
            ):
                heapq.heappush(heap, rank | pos)
            prev_pos = pos - 1
            while prev_pos > 0 and tokens[prev_pos] is None:
                prev_pos -= 1
            if (
                pos
                and (rank := get_rank(tokens[prev_pos] << _ID_BITS | merged))
                is not None
            ):
                heapq.heappush(heap, rank | prev_pos)
        return [token for token in tokens if token is not None]


class MergeStream:
    """Streaming encoder from bytes, with each word terminated by ``WORD_END``, to packed 32-bit token ids.

    Attributes:
        held: Buffered bytes whose tokens are not yet stable. Never exceeds ``max_held``, regardless of word length.
    """

    def __init__(self, merges: MergeList) -> None:
        self._merges = merges
        self._remembered = lru_cache(_MAX_CACHED_WORDS)(self._whole_word)
        self.held = b""
        self.max_held = merges.lookahead + max(merges.sizes.values())

    def _stable(self, word: bytes) -> tuple[array, bytes]:
        """Return the leading token ids that further input cannot change, and the remaining bytes of the word."""
        token_ids = array("i")
        pos = 0
        merges = self._merges
        while len(word) - pos > self.max_held:
            # Exclude the last byte from the window, since it is not yet known whether it ends the word.
            window_end = min(
                pos + _LOOKAHEADS_PER_WINDOW * self.max_held, len(word) - 1
            )
            for token in merges.apply(word[pos:window_end], ends_word=False):
                if pos + merges.sizes[token] + merges.lookahead > window_end:
                    break
                token_ids.append(token)
                pos += merges.sizes[token]
        return token_ids, word[pos:]

    def _whole_word(self, word: bytes) -> bytes:
        token_ids, remainder = self._stable(word)
        token_ids.fromlist(self._merges.apply(remainder, ends_word=True))
        return token_ids.tobytes()

    def feed(self, data: bytes) -> bytes:
        """Consume ``data`` and return the newly stable token ids. The end of a word flushes the buffer."""
        *words, partial_word = (self.held + data).split(WORD_END)
        encode_cached = self._remembered
        encode = self._whole_word
        encoded_words = [
            encode_cached(word) if len(word) <= _MAX_CACHED_WORD_BYTES else encode(word)
            for word in words
        ]
        stable_ids, self.held = self._stable(partial_word)
        return b"".join(encoded_words) + stable_ids.tobytes()
