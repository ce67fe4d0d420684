"""Arrow-batched Spark functions for CRC-32C.

Each batch of binary values reaches Python as one Arrow array; its data and
offset buffers go to the NumPy kernel without per-row Python objects.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparklake.functions.crc32c import crc32c_segments


def _buffers(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(data, offsets) of a binary array, offsets rebased to the data."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    large = pa.types.is_large_binary(arr.type)
    _, off_buf, data_buf = arr.buffers()
    off_type = np.int64 if large else np.int32
    offsets = np.frombuffer(off_buf, dtype=off_type)[arr.offset: arr.offset + len(arr) + 1].astype(np.int64)
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, dtype=np.uint8)
    return data, offsets


@F.arrow_udf(T.LongType())
def _crc32c_batch(content: pa.Array) -> pa.Array:
    data, offsets = _buffers(content)
    crcs = crc32c_segments(data, offsets).astype(np.int64)
    return pa.array(crcs, type=pa.int64(), mask=content.is_null().to_numpy(zero_copy_only=False))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _crc32c_parts_batch(content: pa.Array, chunk: pa.Array) -> pa.Array:
    data, offsets = _buffers(content)
    step = chunk.to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = np.diff(offsets)
    counts = np.maximum(-(-lengths // step), 1)
    part_index = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(offsets[:-1], counts) + part_index * np.repeat(step, counts)
    ends = np.minimum(starts + np.repeat(step, counts), np.repeat(offsets[1:], counts))
    seg = np.empty(len(starts) * 2, dtype=np.int64)
    crcs = np.zeros(len(starts), dtype=np.int64)
    if len(starts):
        bounds = np.concatenate([starts, ends[-1:]])
        contiguous = np.all(starts[1:] == ends[:-1])
        if contiguous:
            crcs = crc32c_segments(data, bounds).astype(np.int64)
        else:
            seg[0::2], seg[1::2] = starts, ends
            crcs = crc32c_segments(data, seg)[0::2].astype(np.int64)
    list_offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    mask = content.is_null().to_numpy(zero_copy_only=False)
    return pa.ListArray.from_arrays(pa.array(list_offsets), pa.array(crcs, type=pa.int64()), mask=pa.array(mask))


def crc32c(content: Column) -> Column:
    """CRC-32C of a binary column as an unsigned value in a bigint."""
    return _crc32c_batch(content)


def crc32c_parts(content: Column, chunk: Column) -> Column:
    """CRC-32C of each ``chunk``-byte part of a binary column, in order; an
    empty value has one (empty) part."""
    return _crc32c_parts_batch(content, chunk)


def crc_base64(crc: Column) -> Column:
    """The store's form of a CRC: base64 of its four big-endian bytes."""
    return F.base64(F.unhex(F.lpad(F.hex(crc), 8, "0")))
