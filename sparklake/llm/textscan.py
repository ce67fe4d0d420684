"""Vectorised scans over many texts at once.

A batch of texts lies in one byte buffer (Arrow's own layout), so words,
rolling hashes and window minima of thousands of texts are a few NumPy passes
over that buffer instead of a Python loop per word.  Positions that would
cross from one text into the next are masked out by the callers.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
NO_LETTERS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(BASE))


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the ``n + 1`` bounds between them.
    A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, bounds, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(bounds, np.int64)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


@lru_cache(maxsize=2)
def _powers(size: int, inverse: bool) -> np.ndarray:
    base = pow(BASE, -1, 1 << 64) if inverse else BASE
    out = np.empty(size, U64)
    out[0] = 1
    done = 1
    while done < size:
        step = min(done, size - done)
        np.multiply(out[:step], U64(pow(base, done, 1 << 64)), out=out[done: done + step])
        done += step
    return out


def powers(n: int, inverse: bool = False) -> np.ndarray:
    return _powers(1 << max(16, int(n).bit_length()), inverse)[:n]


def prefix_hash(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes (mod 2**64) of every prefix of ``codes``."""
    out = np.zeros(len(codes) + 1, U64)
    np.cumsum(codes * powers(len(codes)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the symbols in ``[start, end)``, the same wherever they stand."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix), inverse=True)[start])


def rolling_hash(prefix: np.ndarray, width: int) -> np.ndarray:
    """:func:`span_hash` of every span of ``width`` symbols."""
    n = len(prefix) - width
    if n <= 0:
        return np.zeros(0, U64)
    return mix((prefix[width:] - prefix[:n]) * powers(n, inverse=True))


def words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word (by default ``[^\\x20\\x09-\\x0D]+``) of
    all texts, and the ``n + 1`` bounds between the texts' words."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    starts[edges] = inside[edges]
    ends = inside[:-1] & ~inside[1:]
    last = bounds[1:][bounds[1:] > 0] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, bounds)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit code of every word, with A-Z lower-cased if asked."""
    codes = (BYTE_CODES[LOWER] if lower else BYTE_CODES)[data]
    return span_hash(prefix_hash(codes), start, end)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    if span < width:
        rest = width - span
        out = np.minimum(out[:-rest], out[rest:])
    return out


def pieces(column: pa.ChunkedArray | pa.Array, limit: int = 3 << 19):
    """Row ranges whose texts hold about ``limit`` bytes, so that the work
    arrays of a scan stay small; one long text forms a range of its own."""
    _, bounds = buffers(column)
    row = 0
    while row < len(bounds) - 1:
        until = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        yield row, until
        row = until
