"""Texts of an Arrow column as flat NumPy arrays: bytes, words and range hashes.

The helpers run inside Spark tasks.  They take a slice of a column at a time
(`row_slices`), so that the eight-byte arrays made from a text stay small
whatever the size of the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

#: Multiplier of the range hashes and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def blank_separated() -> np.ndarray:
    """Table of the bytes that words consist of: all but blank, tab and line breaks."""
    table = np.ones(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        have = np.full(size, base & (2**64 - 1), dtype=np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if size <= 1 << 22:
            _powers[base] = have
    return have[:n]


class RangeHash:
    """Hashes of any ranges of a sequence of 64-bit values, from prefix sums."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.back = powers(INVERSE, n + 1)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * powers(BASE, n), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])

    def all_of(self, size: int) -> np.ndarray:
        """Hashes of the ranges of `size` values at every start."""
        ends = self.sums[size:]
        return mix((ends - self.sums[:len(ends)]) * self.back[:len(ends)])


def byte_hashes(data: np.ndarray) -> RangeHash:
    return RangeHash(BYTE_VALUES[data])


def row_slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
               ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets) for slices of about `size` bytes.

    A null text has no bytes.  A text above `size` is a slice of its own.
    """
    done = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if chunk.null_count:
            chunk = chunk.fill_null(b"" if pa.types.is_binary(chunk.type) or pa.types.is_large_binary(chunk.type) else "")
        large = pa.types.is_large_string(chunk.type) or pa.types.is_large_binary(chunk.type)
        _, where, data = chunk.buffers()
        if not len(chunk):
            continue
        at = np.frombuffer(where, dtype=np.int64 if large else np.int32)[chunk.offset:chunk.offset + len(chunk) + 1].astype(np.int64)
        flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        lo = 0
        while lo < len(chunk):
            hi = max(lo + 1, int(np.searchsorted(at, at[lo] + size, side="right")) - 1)
            yield done + lo, done + hi, flat[at[lo]:at[hi]], at[lo:hi + 1] - at[lo]
            lo = hi
        done += len(chunk)


def word_bounds(data: np.ndarray, rows: np.ndarray, letters: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the first word of each row (with the total last)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = letters[data]
    edge = inside[1:] != inside[:-1]
    # Two rows may touch without a separator: a word ends where its row does.
    cuts = np.unique(rows[1:-1])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    edges = np.flatnonzero(edge)
    if len(cuts):
        edges = np.sort(np.concatenate([edges, cuts, cuts]), kind="stable")
    starts, ends = edges[0::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, rows)


def strings(data: np.ndarray, rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column of `kind` (string or binary) over flat bytes and row offsets."""
    return pa.Array.from_buffers(kind, len(rows) - 1, [None, pa.py_buffer(rows.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
