"""Bit packing of fixed-width integers: value i starts at bit ``i * bits``, least significant bit first.

Eight values fill exactly ``bits`` bytes, so each position in a group of eight is vectorized across all groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_GROUP = 8
_MAX_BITS = 31


def min_bit_width(max_value: int) -> int:
    """Return the minimum bit width that can represent every value from 0 to ``max_value``."""
    return max(max_value.bit_length(), 1)


def _byte_overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield (slot, byte, shift) for each byte a value overlaps in its group; the byte starts at value bit ``shift``."""
    for slot in range(_GROUP):
        for byte in range(slot * bits // 8, ((slot + 1) * bits + 7) // 8):
            yield slot, byte, 8 * byte - slot * bits


def pack(values: np.ndarray, bits: int) -> bytes:
    """Pack the values into ``ceil(len(values) * bits / 8)`` bytes."""
    if not 1 <= bits <= _MAX_BITS or (
        len(values) and not 0 <= values.min() <= values.max() < 1 << bits
    ):
        raise ValueError(f"the values must fit {bits} bits, and {_MAX_BITS} at most")
    groups = np.pad(values.astype(np.uint32), (0, -len(values) % _GROUP)).reshape(
        -1, _GROUP
    )
    packed = np.zeros((len(groups), bits), dtype=np.uint8)
    for slot, byte, shift in _byte_overlaps(bits):
        packed[:, byte] |= (
            groups[:, slot] >> shift if shift >= 0 else groups[:, slot] << -shift
        ).astype(np.uint8)
    return packed.tobytes()[: (len(values) * bits + 7) // 8]


def unpack(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the values from ``start`` to ``stop`` (exclusive), reading only the groups that contain them."""
    start_group = start // _GROUP
    stop_group = (stop + _GROUP - 1) // _GROUP
    packed = np.frombuffer(data, dtype=np.uint8)[start_group * bits : stop_group * bits]
    packed = np.pad(packed, (0, -len(packed) % bits)).reshape(-1, bits)
    groups = np.zeros((_GROUP, len(packed)), dtype=np.uint32)
    for slot, byte, shift in _byte_overlaps(bits):
        byte_values = packed[:, byte].astype(np.uint32)
        groups[slot] |= byte_values << shift if shift >= 0 else byte_values >> -shift
    values = (groups & (1 << bits) - 1).T.ravel().view(np.int32)
    return values[start - start_group * _GROUP : stop - start_group * _GROUP]
