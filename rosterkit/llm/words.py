"""Words and word-sequence hashes of whole Arrow batches of text.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single bytes in UTF-8, so words can
be found in the raw buffer of an Arrow string array without decoding it. Every
function here works on a batch at once and never on one word at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Text handled at once. The arrays of one piece take about 40 times as much
# memory; a single longer document is handled whole.
PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C13)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the word."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: np.uint64, size: int) -> np.ndarray:
    """``base ** 0 .. base ** (size - 1)`` modulo 2**64."""
    return _powers(int(base), 1 << max(10, int(size - 1).bit_length()))[:size]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, from one running sum."""
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, max(1, len(values)))[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * powers(inverse, len(values) + 1)[starts])


class Words:
    """The words of a piece of a batch.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of
    document ``i`` are those from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, offsets = text_bytes(texts)
        if lower:
            self.data = _LOWER[self.data]
        space = _SPACE[self.data]
        before, after = np.ones(len(space), dtype=bool), np.ones(len(space), dtype=bool)
        before[1:], after[:-1] = space[:-1], space[1:]
        edges = offsets[(offsets > 0) & (offsets < len(space))]
        before[edges], after[edges - 1] = True, True
        word = ~space
        self.starts = np.flatnonzero(word & before)
        self.ends = np.flatnonzero(word & after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.offsets = offsets

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Words per document."""
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        return byte_hashes(self.data, self.starts, self.ends)

    def left(self) -> np.ndarray:
        """For each word, how many words its document has from it on."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch of bytes."""
    return range_hashes(_BYTE_CODE[data], starts, ends, _BYTE_BASE)


def sequence_hashes(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position in ``at``."""
    return range_hashes(hashes, at, at + size, _WORD_BASE)


def window_hashes(hashes: np.ndarray, left: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` words start within one document, and their hashes."""
    at = np.flatnonzero(left >= size)
    return at, sequence_hashes(hashes, at, size)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text array, null as empty, and each text's offset."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``PIECE_BYTES`` of text, one row at least."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to
