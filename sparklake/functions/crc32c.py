"""CRC-32C (Castagnoli) of many byte strings at once, with NumPy.

The store's checksum is CRC-32C: reflected polynomial 0x82F63B78, initial
value and final xor 0xFFFFFFFF, sent as base64 of its four big-endian bytes.
Spark's ``crc32`` is the zip polynomial, so it cannot stand in.

A byte-at-a-time loop in Python runs at a few MB/s.  A CRC started from zero is
the xor of what each byte adds, and that depends only on the byte and on how many
bytes follow it.  So every string of a batch is cut into fixed lanes (zero-padded
at the front, which leaves a CRC started from zero unchanged), a table gives what
each byte adds to its lane, and each lane's sum is moved over the bytes after it.
The standard initial value is applied last, as a shift by the string's length.
Shifting a CRC by n zero bytes is linear over GF(2), so each shift is four table
lookups on the register's bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

POLY = 0x82F63B78
LANE = 1024
SLAB = 256  # lanes looked up at once
MAX_LOG2 = 48


@lru_cache(maxsize=1)
def _byte_table() -> np.ndarray:
    """The CRC of each single byte, started from zero."""
    c = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        c = np.where(c & 1, (c >> np.uint32(1)) ^ np.uint32(POLY), c >> np.uint32(1)).astype(np.uint32)
    return c


@lru_cache(maxsize=1)
def _lane_table() -> np.ndarray:
    """What byte v at place p adds to its lane's CRC, at index 256 * p + v."""
    t = np.zeros((LANE, 256), dtype=np.uint32)
    t[-1] = _byte_table()
    for p in range(LANE - 2, -1, -1):
        t[p] = (t[p + 1] >> np.uint32(8)) ^ t[-1][t[p + 1] & np.uint32(0xFF)]
    return t.ravel()


def _apply(tables: np.ndarray, x: np.ndarray) -> np.ndarray:
    return (
        tables[0][x & np.uint32(0xFF)]
        ^ tables[1][(x >> np.uint32(8)) & np.uint32(0xFF)]
        ^ tables[2][(x >> np.uint32(16)) & np.uint32(0xFF)]
        ^ tables[3][x >> np.uint32(24)]
    )


def _tables_from_images(images: np.ndarray) -> np.ndarray:
    """Byte lookup tables of a linear map given the images of the 32 bits."""
    bits = ((np.arange(256)[:, None] >> np.arange(8)[None, :]) & 1).astype(bool)
    out = np.zeros((4, 256), dtype=np.uint32)
    for p in range(4):
        cols = images[p * 8:(p + 1) * 8]
        out[p] = np.bitwise_xor.reduce(np.where(bits, cols[None, :], np.uint32(0)), axis=1)
    return out


@lru_cache(maxsize=1)
def _shift_tables() -> np.ndarray:
    """shift[b]: tables of the map "append 2**b zero bytes" on a register."""
    t0 = _byte_table()
    unit = (np.uint32(1) << np.arange(32, dtype=np.uint32)).astype(np.uint32)
    one = (t0[unit & np.uint32(0xFF)] ^ (unit >> np.uint32(8))).astype(np.uint32)
    levels = [_tables_from_images(one)]
    for _ in range(1, MAX_LOG2):
        prev = levels[-1]
        levels.append(_tables_from_images(_apply(prev, _apply(prev, unit))))
    return np.stack(levels)


def shift(crc: np.ndarray, nbytes: np.ndarray) -> np.ndarray:
    """Registers ``crc`` advanced over ``nbytes`` zero bytes each."""
    tables = _shift_tables()
    x = crc.astype(np.uint32).copy()
    n = nbytes.astype(np.int64)
    for b in range(int(n.max(initial=0)).bit_length()):
        sel = ((n >> b) & 1).astype(bool)
        if sel.any():
            x[sel] = _apply(tables[b], x[sel])
    return x


@lru_cache(maxsize=1)
def _shift_lists() -> list:
    return _shift_tables().tolist()


def _shift_one(crc: int, nbytes: int) -> int:
    """One register advanced over ``nbytes`` zero bytes."""
    for t in _shift_lists():
        if not nbytes:
            break
        if nbytes & 1:
            crc = t[0][crc & 0xFF] ^ t[1][crc >> 8 & 0xFF] ^ t[2][crc >> 16 & 0xFF] ^ t[3][crc >> 24]
        nbytes >>= 1
    return crc


@lru_cache(maxsize=1)
def _places() -> np.ndarray:
    """Where the values of each place of a lane start in the lane table."""
    return np.arange(LANE) * 256


@lru_cache(maxsize=1)
def _lane_step() -> list:
    """Lookup tables that advance a register over one lane of zero bytes."""
    return _shift_tables()[LANE.bit_length() - 1].tolist()


def _lane_sums(block: np.ndarray) -> np.ndarray:
    """The CRC, started from zero, of each row of ``block``."""
    table, places = _lane_table(), _places()
    return np.concatenate([
        np.bitwise_xor.reduce(table.take(block[i:i + SLAB] + places), axis=1) for i in range(0, len(block), SLAB)])


def crc32c_segments(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """CRC-32C of ``data[offsets[i]:offsets[i+1]]`` for every i."""
    offsets = offsets.astype(np.int64)
    lengths = np.diff(offsets)
    lanes = -(-lengths // LANE)
    ends = np.cumsum(lanes)
    raw, filled = np.zeros(len(lengths), dtype=np.uint32), np.flatnonzero(lengths)
    if len(filled):
        block = np.zeros(ends[-1] * LANE, dtype=np.uint8)
        for i in filled:
            block[ends[i] * LANE - lengths[i]:ends[i] * LANE] = data[offsets[i]:offsets[i + 1]]
        after = (np.repeat(ends, lanes) - np.arange(ends[-1]) - 1) * LANE
        moved = shift(_lane_sums(block.reshape(-1, LANE)), after)
        raw[filled] = np.bitwise_xor.reduceat(moved, (ends - lanes)[filled])
    init = shift(np.full(len(lengths), 0xFFFFFFFF, dtype=np.uint32), lengths)
    return raw ^ init ^ np.uint32(0xFFFFFFFF)


def crc32c(data: bytes, before: int = 0) -> int:
    """CRC-32C of ``data``, or of all bytes so far when ``before`` is that of the
    bytes ahead of it."""
    raw, lanes = 0, -(-len(data) // LANE)
    if lanes:
        block = np.zeros(lanes * LANE, dtype=np.uint8)
        block[lanes * LANE - len(data):] = np.frombuffer(data, dtype=np.uint8)
        t0, t1, t2, t3 = _lane_step()
        for lane in _lane_sums(block.reshape(-1, LANE)).tolist():
            raw = t0[raw & 0xFF] ^ t1[raw >> 8 & 0xFF] ^ t2[raw >> 16 & 0xFF] ^ t3[raw >> 24] ^ lane
    return raw ^ _shift_one(before ^ 0xFFFFFFFF, len(data)) ^ 0xFFFFFFFF


def combine(crc1: np.ndarray, crc2: np.ndarray, len2: np.ndarray) -> np.ndarray:
    """CRC-32C of A+B from CRC(A), CRC(B) and len(B)."""
    return shift(crc1, len2) ^ crc2.astype(np.uint32)


def crc32c_stream(chunks: Iterable[bytes]) -> int:
    """CRC-32C of bytes that come in chunks."""
    total = 0
    for data in chunks:
        total = crc32c(data, total)
    return total


def to_base64(crc: int) -> str:
    """The store's form: base64 of the four big-endian bytes."""
    return base64.b64encode(int(crc).to_bytes(4, "big")).decode("ascii")
