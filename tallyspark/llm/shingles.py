"""Word shingles of documents and their minhash signatures, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyspark.llm.sequences import RangeHash, blank_separated, byte_hashes, lower_ascii, row_slices, word_bounds

SHINGLE_WORDS = 5


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int = SHINGLE_WORDS
                 ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hashes, row offsets): the sorted distinct shingles of each text.

    Words are separated by blanks, tabs and line breaks; A-Z count as a-z.  A text of
    fewer than `size` words has one shingle, all its words; one without words has none.
    """
    letters = blank_separated()
    for lo, _, data, rows in row_slices(column):
        data = lower_ascii(data)
        start, end, first = word_bounds(data, rows, letters)
        ranges = RangeHash(byte_hashes(data).of(start, end))
        words = np.diff(first)
        n = np.where(words >= size, words - size + 1, np.minimum(words, 1))
        row = np.repeat(np.arange(len(n)), n)
        at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        hashes = ranges.of(at, np.minimum(at + size, first[row + 1]))
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        yield lo, hashes[new], np.searchsorted(row[new], np.arange(len(n) + 1))


class Minima:
    """Minima of `count` universal hash functions over sets of 64-bit hashes."""

    def __init__(self, count: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.factor = rng.integers(0, 1 << 31, (count, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shift = rng.integers(0, 1 << 32, (count, 1), dtype=np.uint32)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The least value of each function; `hashes` isn't empty."""
        x = (hashes >> np.uint64(32)).astype(np.uint32)[None, :]
        parts = [(x[:, i:i + 2048] * self.factor + self.shift).min(axis=1) for i in range(0, x.shape[1], 2048)]
        return parts[0] if len(parts) == 1 else np.min(parts, axis=0)
