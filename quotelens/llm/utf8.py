"""Incremental UTF-8 decoding for chunks that may end mid-character, such as token bytes."""

from __future__ import annotations

# A state holds the number of continuation bytes remaining and the valid range for the next byte.
_INITIAL_STATE = (0, 0x80, 0xBF)

# Well-formed lead byte ranges from the Unicode Standard, as (first, last, next state).
_LEAD_BYTE_RANGES = (
    (0xC2, 0xDF, (1, 0x80, 0xBF)),
    (0xE0, 0xE0, (2, 0xA0, 0xBF)),
    (0xE1, 0xEC, (2, 0x80, 0xBF)),
    (0xED, 0xED, (2, 0x80, 0x9F)),
    (0xEE, 0xEF, (2, 0x80, 0xBF)),
    (0xF0, 0xF0, (3, 0x90, 0xBF)),
    (0xF1, 0xF3, (3, 0x80, 0xBF)),
    (0xF4, 0xF4, (3, 0x80, 0x8F)),
)
_STATE_BY_LEAD_BYTE = {
    byte: state
    for first, last, state in _LEAD_BYTE_RANGES
    for byte in range(first, last + 1)
}
_MAX_PENDING_BYTES = 3


class Utf8Stream:
    """An incremental decoder that emits each character once it is complete. Invalid bytes are replaced with U+FFFD."""

    def __init__(self) -> None:
        self._state, self._held = _INITIAL_STATE, b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by ``chunk``, buffering any incomplete trailing sequence."""
        state = self._state
        pending_bytes = len(self._held)
        if len(chunk) > _MAX_PENDING_BYTES:
            # UTF-8 is self-synchronising, so the state after a long chunk depends only on its last bytes.
            state, pending_bytes = _INITIAL_STATE, 0
        for byte in chunk[-_MAX_PENDING_BYTES:]:
            remaining, low, high = state
            if remaining and low <= byte <= high:
                state = (remaining - 1, 0x80, 0xBF)
                pending_bytes = pending_bytes + 1
            else:
                state = _STATE_BY_LEAD_BYTE.get(byte, _INITIAL_STATE)
                pending_bytes = 1
        data = self._held + chunk
        complete_bytes = (
            len(data) if state == _INITIAL_STATE else len(data) - pending_bytes
        )
        self._state, self._held = state, data[complete_bytes:]
        return data[:complete_bytes].decode(errors="replace")

    def finish(self) -> str:
        """Reset the decoder, returning U+FFFD if the stream ended mid-character."""
        is_truncated = bool(self._held)
        self._state, self._held = _INITIAL_STATE, b""
        return "�" if is_truncated else ""
