"""Words of many texts at once, as byte spans and 64-bit hashes in numpy arrays.

Texts of a batch are laid end to end in one byte array with white space between them, so
that a handful of array operations finds and hashes every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def slices(batch: pa.RecordBatch | pa.Table, column: str, max_bytes: int = 2 << 20) -> Iterator:
    """Consecutive row ranges of ``batch`` holding about ``max_bytes`` of text each.

    No text is cut: one longer than ``max_bytes`` forms a range of its own.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False) \
        if isinstance(batch, pa.RecordBatch) else \
        pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for lo, hi in zip(edges, edges[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (an invertible finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def coefficients(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    steps = np.arange(1, n + 1, dtype=U64) * U64(0x9E3779B97F4A7C15)
    return mix(steps + U64(seed)) | U64(1)


def span_hashes(data: np.ndarray, length: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each of the byte strings (none empty) that lie end to end in ``data``."""
    if not len(length):
        return np.zeros(0, dtype=U64)
    first = np.cumsum(length) - length
    place = np.arange(len(data)) - np.repeat(first, length)
    values = data.astype(U64) + U64(1)
    values *= coefficients(int(length.max()), seed)[place]
    return mix(np.add.reduceat(values, first) + length.astype(U64))


class Words:
    """The words (runs of non-white-space bytes) of a list of texts.

    ``start`` and ``end`` are byte positions in ``buffer``; ``first`` has, for each text and
    one past the last, the number of its first word.
    """

    def __init__(self, texts: list[bytes]):
        self.buffer = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
        self._space = SPACES[self.buffer]
        edges = np.flatnonzero(self._space[1:] != self._space[:-1]) + 1
        self.start, self.end = edges[0::2], edges[1::2]
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        begins = np.concatenate([[1], 1 + np.cumsum(sizes + 1)])
        self.text_start = begins
        self.first = np.searchsorted(self.start, begins)

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.buffer[~self._space], self.end - self.start, seed)


def sequence_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes (in order)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=U64)
    total = np.zeros(n, dtype=U64)
    for j, c in enumerate(coefficients(size, seed)):
        total += words[j:j + n] * c
    return mix(total)
