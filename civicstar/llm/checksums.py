"""CRC-32 of many spans of bytes at once."""

from __future__ import annotations

import zlib

import numpy as np

_ALL = np.uint32(0xFFFFFFFF)
#: Spans up to this length advance together, a byte at a time; longer ones are few and go alone.
_TOGETHER = 64


def _step_table() -> np.ndarray:
    """What each value of the lowest byte adds to the shifted register."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_STEP = _step_table()


def crc32_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                before: np.ndarray | None = None) -> np.ndarray:
    """The unsigned CRC-32 of each span, or of the bytes with checksum ``before`` and then the span."""
    length = end - start
    order = np.argsort(-length, kind="stable")
    register = np.full(len(start), _ALL) if before is None else before.astype(np.uint32)[order] ^ _ALL
    at, length = start[order], length[order]
    alone = int(np.searchsorted(-length, -_TOGETHER))
    for i in range(alone):
        register[i] = zlib.crc32(data[at[i]:at[i] + length[i]].tobytes(), int(register[i] ^ _ALL)) ^ int(_ALL)
    at, length, rest = at[alone:], length[alone:], register[alone:]
    for i in range(length[0] if len(length) else 0):
        live = int(np.searchsorted(-length, -i))
        part = rest[:live]
        rest[:live] = _STEP[(part ^ data[at[:live] + i]) & np.uint32(255)] ^ (part >> np.uint32(8))
    found = np.empty(len(start), np.uint32)
    found[order] = register ^ _ALL
    return found
