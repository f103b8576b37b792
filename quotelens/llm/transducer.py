"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to token ids.

A token sequence is the encoding of its bytes if and only if every adjacent pair is unchanged when re-encoded in
isolation (Berglund, Martens and van der Merwe, 2024). This gives a nondeterministic transducer that traverses the
vocabulary trie and hypothesises token boundaries. It is determinised lazily: a state is the set of active hypotheses,
and a token is emitted as soon as all of them start with it. The output delay is bounded for a given vocabulary
(Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import itertools
import math
import struct
from collections.abc import Mapping

# The completed tokens that have not been emitted yet, and the bytes of the current partial token.
Hypothesis = tuple[tuple[int, ...], bytes]
Hypotheses = tuple[Hypothesis, ...]

START = 0
_END = 256
_ALPHABET_SIZE = _END + 1


def ids_to_bytes(*ids: int) -> bytes:
    """Pack token ids as little-endian 32-bit integers, the transducer's output format."""
    return struct.pack(f"<{len(ids)}I", *ids)


def compile_merges(ranks: Mapping[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each token reachable by BPE merges to the pair of tokens it is merged from."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    merges = {}
    for token, rank in ranks.items():
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, math.inf)
                for left, right in itertools.pairwise(parts)
            ]
            if min(pair_ranks) == math.inf:
                break
            index = pair_ranks.index(min(pair_ranks))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        if len(parts) == 2:
            if any(len(part) > 1 and ranks[part] > rank for part in parts):
                raise ValueError(
                    f"the token {token!r} ranks before a part of itself, so these are not merge ranks"
                )
            merges[rank] = (ranks[parts[0]], ranks[parts[1]])
    return merges


class Transducer:
    """A deterministic BPE transducer that builds and caches states and arcs as the input visits them.

    The cache is cleared when it reaches ``max_states``, which bounds memory use without affecting the result.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        merges: Mapping[int, tuple[int, int]],
        max_states: int = 160_000,
    ) -> None:
        self._merges = merges
        self._ranks = {
            token: rank
            for token, rank in ranks.items()
            if len(token) == 1 or rank in merges
        }
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._trie = {
            token[:size] for token in self._ranks for size in range(1, len(token) + 1)
        }
        self._max_states = max_states
        # For each state: its hypotheses, and the pending tokens assuming a token boundary at that state.
        self._guesses: list[tuple[Hypotheses, tuple[int, ...]]] = []
        self._states: dict[Hypotheses, int] = {}
        # State ids are multiples of the alphabet size, so state + symbol uniquely identifies an arc.
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._forget()

    def _forget(self) -> None:
        for cache in (self._guesses, self._states, self._arcs):
            cache.clear()
        self._state((((), b""),))

    def _state(self, hypotheses: Hypotheses) -> int:
        state = self._states.get(hypotheses)
        if state is None:
            state = self._states[hypotheses] = _ALPHABET_SIZE * len(self._guesses)
            self._guesses.append((hypotheses, self._closed(hypotheses)))
        return state

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes precedence, undoing adjacent merges in reverse order."""
        merges = self._merges
        tokens = self._tokens
        rank_limit = math.inf
        while self._ranks.get(tokens[left] + tokens[right], math.inf) >= rank_limit:
            # Merges of equal rank are applied left to right.
            if left in merges and (left > right or right not in merges):
                rank_limit, left = left, merges[left][1]
            elif right in merges:
                rank_limit, right = right + 1, merges[right][0]
            else:
                return True
        return False

    def _closed(self, hypotheses: Hypotheses) -> tuple[int, ...]:
        """Return the pending tokens of the unique hypothesis that allows a token boundary here."""
        for pending, prefix in hypotheses:
            token = self._ranks.get(prefix)
            if token is not None and (
                not pending or self._stay_apart(pending[-1], token)
            ):
                return (*pending, token)
        return ()

    def _determinise(self, state: int, symbol: int) -> tuple[int, bytes]:
        hypotheses, completed = self._guesses[state // _ALPHABET_SIZE]
        if (
            len(self._guesses) >= self._max_states
            or len(self._arcs) >= 3 * self._max_states
        ):
            self._forget()
            state = self._state(hypotheses)
        if symbol == _END:
            arc = (START, ids_to_bytes(*completed))
        else:
            byte = bytes([symbol])
            active = [
                (pending, extended)
                for pending, prefix in hypotheses
                if prefix and (extended := prefix + byte) in self._trie
            ]
            common_length = len(completed)
            for pending, _ in active:
                while pending[:common_length] != completed[:common_length]:
                    common_length -= 1
            active.append((completed, byte))
            next_state = self._state(
                tuple([(pending[common_length:], prefix) for pending, prefix in active])
            )
            arc = (next_state, ids_to_bytes(*completed[:common_length]))
        self._arcs[state + symbol] = arc
        return arc

    def feed(self, state: int, data: bytes) -> tuple[int, bytearray]:
        """Consume ``data`` and return the new state and the emitted token ids."""
        get_cached_arc = self._arcs.get
        emitted = bytearray()
        for byte in data:
            state, ids = get_cached_arc(state + byte) or self._determinise(state, byte)
            emitted += ids
        return state, emitted

    def finish(self, state: int) -> bytes:
        """Return the token ids still pending at the end of the input."""
        return (self._arcs.get(state + _END) or self._determinise(state, _END))[1]

    def encode(self, data: bytes) -> bytes:
        """Encode a complete input as token ids."""
        state, emitted = self.feed(START, data)
        return bytes(emitted) + self.finish(state)
