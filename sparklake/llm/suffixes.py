"""Removal of byte passages that occur earlier in the corpus, by suffix sort.

Candidate passages come from :mod:`repeats`.  Where their surroundings differ,
the suffixes that start there are sorted: a merge sort whose comparisons find
the common extension of two suffixes by binary search over prefix hashes, so a
comparison takes a logarithmic number of steps, and neighbours that seem equal
are verified byte by byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.llm import repeats as rp
from sparklake.llm import textscan as ts
from sparklake.llm.common import folder, keyed
from sparklake.sources.tables import read_table

SPAN = 100
GRAM = 28


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Length of the common prefix (up to ``width``) of suffixes ``a`` and
    ``b``, which must have ``width`` symbols."""
    inverse = ts.powers(len(prefix), inverse=True)
    length = np.zeros(len(a), np.int64)
    for bit in (1 << k for k in reversed(range(width.bit_length()))):
        x, y = a + length, b + length
        step = np.minimum(bit, width - length)
        same = (prefix[x + step] - prefix[x]) * inverse[x] == (prefix[y + step] - prefix[y]) * inverse[y]
        length += np.where(same, step, 0)
    return length


def sort_suffixes(data: np.ndarray, prefix: np.ndarray, start: np.ndarray, segment: np.ndarray, width: int) -> np.ndarray:
    """Order of the suffixes ``start`` by their first ``width`` bytes within
    each segment (segments must be contiguous): all merges of one level of a
    merge sort run at once."""
    size = np.bincount(segment)
    base = (np.cumsum(size) - size)[segment]
    size = size[segment]
    order = np.arange(len(start))
    block = 1
    while True:
        live = np.flatnonzero(size > block)
        if not len(live):
            return order
        place = live - base[live]
        mine = place // block
        other = mine ^ 1
        low = np.minimum(other * block, size[live])
        high = np.minimum(low + block, size[live])
        begin, right = low.copy(), (mine & 1).astype(bool)
        while True:
            open_ = np.flatnonzero(low < high)
            if not len(open_):
                break
            middle = (low[open_] + high[open_]) // 2
            a, b = start[order[live[open_]]], start[order[base[live[open_]] + middle]]
            same = common_extension(prefix, a, b, width)
            ends = same == width
            at = np.where(ends, 0, same)
            before = np.where(ends, right[open_], data[b + at] < data[a + at])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        target = base[live] + (mine & ~1) * block + place - mine * block + low - begin
        moved = order.copy()
        moved[target] = order[live]
        order = moved
        block *= 2


def repeated_windows(table: pa.Table) -> pa.Table:
    """Which windows of edge runs also start earlier."""
    data, bounds = rp.slices(table, np.uint8)
    prefix = ts.prefix_hash(ts.BYTE_CODES[data])
    row, step = rp.windows_of(table)
    # equal windows hold their gram at the same offset, so only those compare
    grams = ts.rolling_hash(prefix, GRAM).view(np.int64)
    gram = table.column("gram").to_numpy()
    slice_of = np.repeat(np.arange(len(gram)), np.diff(bounds))
    hits = np.flatnonzero(grams == gram[slice_of[: len(grams)]])
    lead = hits[np.searchsorted(hits, bounds[:-1])] - bounds[:-1]
    group = np.cumsum(np.append(False, gram[1:] != gram[:-1]))
    segment = group[row] * (2 * SPAN) + step - lead[row] + SPAN
    by = np.argsort(segment, kind="stable")
    segment = np.cumsum(np.append(False, np.diff(segment[by]) != 0))
    start = (bounds[row] + step)[by]
    order = sort_suffixes(data, prefix, start, segment, SPAN)
    start = start[order]
    near = np.flatnonzero(segment[1:] == segment[:-1])
    near = near[common_extension(prefix, start[near], start[near + 1], SPAN) == SPAN]
    same = np.zeros(len(start), bool)
    for part in np.array_split(near, len(near) // 10_000 + 1):
        reach = np.arange(SPAN)
        same[part + 1] = (data[start[part][:, None] + reach] == data[start[part + 1][:, None] + reach]).all(axis=1)
    window = by[order]
    text = np.cumsum(~same)
    doc = table.column("doc").to_numpy()[row[window]]
    at = table.column("place").to_numpy()[row[window]]
    at = rp.place(at >> (rp.START_BITS + rp.RUN_BITS), rp.start_of(at) + step[window], 1)
    ranked = np.lexsort((at, doc, text))
    new = np.append(True, np.diff(text[ranked]) != 0)
    first = ranked[new][np.cumsum(new) - 1]
    marked = np.zeros(len(window), bool)
    marked[window[ranked]] = (doc[ranked] != doc[first]) | (at[ranked] != at[first])
    return rp.runs_of(marked, row, step, table)


BYTES = rp.Windows(SPAN, GRAM, rp.byte_symbols)


def repeated_passages(docs: DataFrame, most: int = rp.SLICES_A_TASK) -> DataFrame:
    """Runs of 100-byte windows that also start earlier in the corpus."""
    return rp.repeated_runs(docs, BYTES, repeated_windows, folder(docs.sparkSession, "suffixes"), most)


def _kept(batch: pa.RecordBatch):
    """Texts' bytes, bounds and which bytes stay, part by part."""
    for a, b in ts.pieces(batch.column("text")):
        part = batch.slice(a, b - a)
        data, bounds = ts.buffers(part.column("text"))
        yield part, data, bounds, ~rp.covered(part.column("places"), bounds, SPAN)


def passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes and spans removed, and a SHA-256 of the
    rest.  A null text counts as empty."""
    docs = read_table(spark, tables_dir, "documents")

    def digest(batches):
        for batch in batches:
            for part, data, bounds, keep in _kept(batch):
                gone = np.concatenate([[0], np.cumsum(~keep)])
                edge = ~keep
                edge[1:] &= keep[:-1]
                starts = bounds[:-1][np.diff(bounds) > 0]
                edge[starts] = ~keep[starts]
                spans = np.concatenate([[0], np.cumsum(edge)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_bytes": np.diff(bounds), "n_removed": np.diff(gone[bounds]), "n_spans": np.diff(spans[bounds]),
                    "kept_sha256": [hashlib.sha256(data[a:b][keep[a:b]]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]})

    texts = keyed(docs, "doc_id")
    return rp.with_repeats(texts, repeated_passages(docs)).select("doc_id", "text", "places").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_passages(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages, all columns kept.

    Bytes that a cut leaves of a split character are dropped.  Documents of
    which nothing is left go; those that were empty before stay.
    """

    def strip(batches):
        for batch in batches:
            for part, data, bounds, keep in _kept(batch):
                texts = [data[a:b][keep[a:b]].tobytes().decode("utf-8", "ignore") for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string()), pa.array(np.diff(bounds) > 0)], names=["row", "text", "had"])

    rest = docs.select([F.col(f"`{c}`") for c in docs.columns if c != "text"])
    packed = keyed(docs, F.struct(*[F.col(f"`{c}`") for c in rest.columns]).alias("row"))
    told = rp.with_repeats(packed, repeated_passages(docs)).select("row", "text", "places")
    out = told.mapInArrow(strip, told.select("row", "text", F.lit(True).alias("had")).schema).where("text <> '' or not had")
    return out.select([F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
