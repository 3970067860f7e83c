"""Words, lines and their hashes for whole Arrow batches of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  Bytes are handled by numpy straight from Arrow's buffers, so a text costs
a few nanoseconds a byte and no Python object a word.

A hash is the polynomial sum of random values per byte, modulo 2**64, which prefix sums
give for any span.  Spans that differ have equal hashes with a chance near 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_STEP = 1 << 16
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1 << 63, size=256, dtype=np.uint64) * 2 + 1
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def _powers(base: int) -> np.ndarray:
    steps = np.full(_STEP + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(_INVERSE)


class Texts(NamedTuple):
    """Some rows of a batch: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``, null being empty."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Word ``j`` is ``data[start[j]:end[j]]``; text ``i`` has words ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                most: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut batches into blocks of about ``most`` bytes of text; a longer text is a block."""
    for batch in batches:
        texts = batch.column(column).fill_null("").cast(pa.large_string())
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        low = 0
        while low < len(texts):
            high = int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1
            high = min(max(high, low + 1), len(texts))
            yield Texts(batch.slice(low, high - low), data[offsets[low]:offsets[high]],
                        offsets[low:high + 1] - offsets[low])
            low = high


def find_words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray | None = None) -> Words:
    """The words of each text, or the runs of bytes marked in ``inside``; none spans two texts."""
    if inside is None:
        inside = (data != 32) & (data - np.uint8(9) > 4)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(start, end, np.searchsorted(start, bounds))


def find_lines(data: np.ndarray, bounds: np.ndarray) -> Words:
    r"""The lines of each text, split at \n; an empty text has one empty line."""
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate((bounds[:-1], breaks + 1)), kind="stable")
    end = np.sort(np.concatenate((breaks, bounds[1:])), kind="stable")
    counts = np.diff(np.searchsorted(breaks, bounds)) + 1
    return Words(start, end, np.concatenate(([0], np.cumsum(counts))))


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that every bit depends on all others."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray,
               lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span; ``start`` and ``end`` ascend.  ``lower`` folds A-Z."""
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    low, high, back = (np.zeros(len(start), np.uint64) for _ in range(3))
    total, scale, unscale = 0, 1, 1
    for at in range(0, len(data) + 1, _STEP):
        part = data[at:at + _STEP]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values.take(part, mode="clip") * _POWERS[:len(part)], out=sums[1:])
        i, j = np.searchsorted(start, (at, at + _STEP))
        low[i:j] = sums[start[i:j] - at] * np.uint64(scale) + np.uint64(total)
        back[i:j] = _INVERSES[start[i:j] - at] * np.uint64(unscale)
        i, j = np.searchsorted(end, (at, at + _STEP))
        high[i:j] = sums[end[i:j] - at] * np.uint64(scale) + np.uint64(total)
        total = (total + int(sums[-1]) * scale) % (1 << 64)
        scale = scale * int(_POWERS[_STEP]) % (1 << 64)
        unscale = unscale * int(_INVERSES[_STEP]) % (1 << 64)
    return mix((high - low) * back + (end - start).astype(np.uint64))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the word each starts at."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_BASE) + hashes[i:i + n]
    whole = np.ones(len(hashes) + 1, bool)
    for i in range(1, size):
        whole[np.maximum(first[1:] - i, 0)] = False
    at = np.flatnonzero(whole[:n])
    return mix(runs[at]), at


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of each text's values, 0 for a text without any."""
    totals = np.concatenate((np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64),
                             np.cumsum(values)))
    return totals[first[1:]] - totals[first[:-1]]
