"""Words, hashes and shingles of many texts at once.

A :class:`TextBlock` holds the UTF-8 bytes of a few megabytes of texts and
finds their words with array operations, so no Python object is made per word.
Words are runs of bytes other than space and ``\\t \\n \\v \\f \\r``; a null
text is an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = np.asarray(values, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..size of the hash base and of its inverse modulo 2^64."""
    if len(_powers[0]) <= size:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size + size // 4 + 1, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class TextBlock:
    """Texts laid end to end: ``data[offsets[i]:offsets[i + 1]]`` is text i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = LOWER[data] if lower else data
        self.offsets = offsets
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and for each text the index of
        its first word (with the total count appended)."""
        inside = ~SPACE[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        starts[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        first = np.flatnonzero(starts)
        return first, np.flatnonzero(ends) + 1, np.searchsorted(first, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range."""
        powers, inverses = _power_tables(len(self.data))
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_HASH[self.data] * powers[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverses[starts])


def release_memory() -> None:
    """Return freed memory to the machine, with tables made for a very long
    text. Python workers live on between tasks and would otherwise keep the most
    that any of them needed."""
    if len(_powers[0]) > 2 * BLOCK_BYTES:
        _powers[:] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim is not None:
        trim(0)


def blocks(column: pa.Array, lower: bool = False, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, TextBlock]]:
    """Cut a column of texts into blocks of about ``size`` bytes (a longer
    text is a block of its own); yields (first row, end row, block)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        high = min(high, len(column))
        yield low, high, TextBlock(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], lower)
        low = high
    release_memory()


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside each text, and each text's
    bounds among them. A text with fewer words has its whole sequence as its
    only shingle; one without words has none."""
    counts = np.diff(bounds)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(made)])
    # index of the first word of every shingle
    first = np.arange(ends[-1]) - np.repeat(ends[:-1] - bounds[:-1], made)
    length = np.repeat(np.minimum(counts, width), made)
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    total = np.zeros(len(first), dtype=np.uint64)
    for j in range(width):
        part = padded[first + j]
        if j:
            part = np.where(length > j, part, np.uint64(0))
        total = total * _BASE + part
    return mix(total + length.astype(np.uint64)), ends
