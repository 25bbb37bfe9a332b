"""NumPy views of Arrow text columns: words and 64-bit hashes of byte ranges.

A batch of texts is one UTF-8 buffer plus row offsets, so words and rolling
hashes of all rows come from a few array operations.  Long columns are cut into
blocks of whole rows to bound the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer single text forms a block of its own.
BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = np.full(size, _BASE, np.uint64)
    back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    base[0] = back[0] = 1
    return np.cumprod(base, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    """The one table that a worker keeps: it serves every block but single longer texts."""
    return _powers(BLOCK_BYTES + 1)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str,
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into blocks ``(rows, bytes, offsets)`` of whole texts; NULL is empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        if not len(texts):
            continue
        if texts.null_count:
            texts = texts.fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(texts):
            stop = int(np.searchsorted(ends, ends[start] + block_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), len(texts))
            yield (batch.slice(start, stop - start), whole[ends[start]:ends[stop]],
                   ends[start:stop + 1] - ends[start])
            start = stop
    pa.default_memory_pool().release_unused()  # workers live on after their task


class RangeHasher:
    """Hashes of arbitrary byte ranges of one block, from prefix sums."""

    def __init__(self, data: np.ndarray):
        self._up, self._down = _block_powers() if len(data) <= BLOCK_BYTES else _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._up[:len(data)], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts]
                   + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from every position."""
        count = max(len(self._sums) - length, 0)
        return mix((self._sums[length:] - self._sums[:count]) * self._down[:count])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other letters stay."""
    return _LOWER[data]


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space) and each row's first word.

    The third array has one entry more than there are rows.  A word never
    crosses from one row into the next.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` word hashes, by its first word."""
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for place in range(size):
        total = mix(total + words[place:place + count] + np.uint64(place + 1))
    return total
