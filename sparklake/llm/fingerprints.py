"""SimHash fingerprints of documents and the search for close ones.

The hashed terms of a text (its pairs of neighbouring words, longer words
weighing more) vote on every bit of the fingerprint, so texts with many terms
in common agree in most bits.  For the search, a fingerprint is listed once
under each of its blocks; of two fingerprints that differ in fewer bits than
there are blocks, at least one block is equal, so they meet there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from sparklake.llm import textscan as ts
from sparklake.llm.common import connected, folder, saved, whole_groups

BLOCKS = 8  # of 32 bits
BITS = 32 * BLOCKS
RADIUS = BLOCKS - 1
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(float)
ROWS = 1024  # texts scanned at once, at most
TILE = 200_000  # fingerprints of one table entry that a task compares


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and weight of all terms, text by text, and the bounds between
    texts.  The one word of a text with a single word is its term."""
    data, bounds = ts.buffers(column)
    start, end, of = ts.words(data, bounds)
    n = np.diff(of)
    count = np.where(n > 1, n - 1, n)
    text = np.repeat(np.arange(len(n)), count)
    first = of[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    stop = first + np.minimum(n, 2)[text]
    hashes = ts.span_hash(ts.prefix_hash(ts.word_hashes(data, start, end, lower=True)), first, stop)
    size = end - start
    return hashes, size[first] + size[stop - 1], np.concatenate([[0], np.cumsum(count)])


def simhash(column: pa.Array) -> np.ndarray:
    """The blocks of every text's fingerprint.  A text without words has none of
    the bits set."""
    hashes, weight, bounds = term_hashes(column)
    out = np.zeros((len(column), BLOCKS), np.int64)
    text = np.repeat(np.arange(len(column)), np.diff(bounds)) << 8
    half = np.bincount(text >> 8, weight, minlength=len(column))
    for word in range(BITS // 64):
        mixed = ts.mix(hashes + ts.U64(word + 1)).view(np.uint8).reshape(-1, 8)
        for k in range(8):  # how much weight each value of this byte has in a text tells the votes on its bits
            seen = np.bincount(text + mixed[:, k], weight, minlength=len(column) << 8).reshape(-1, 256)
            byte = np.packbits(2 * (seen @ BYTE_BITS) > half[:, None], axis=1)[:, 0].astype(np.int64)
            out[:, 2 * word + k // 4] |= byte << (24 - 8 * (k % 4))
    return out


def with_fingerprints(df: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and a fingerprint (an array of ``BLOCKS`` numbers of
    32 bits) of every text column named in ``texts``, under the name given there.
    Whole texts count, however long; a null text is empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in range(len(texts)):
                column = batch.column(len(keep) + k)
                blocks = [simhash(column.slice(x, min(ROWS, b - x))) for a, b in ts.pieces(column) for x in range(a, b, ROWS)]
                flat = np.concatenate(blocks).ravel() if blocks else np.zeros(0, np.int64)
                found.append(pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * BLOCKS), pa.array(flat)))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(len(keep))), *found], names=[*keep, *texts.values()])

    told = df.select(*keep, *[F.col(t).alias(f"_text{k}") for k, t in enumerate(texts)])
    schema = df.select(*keep).schema
    for name in texts.values():
        schema = schema.add(name, ArrayType(LongType()))
    return told.mapInArrow(scan, schema)


def as_text(blocks: str | Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(blocks, lambda b: F.lpad(F.lower(F.hex(b)), 8, "0")), "")


def distance(a: str | Column, b: str | Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, n: s + n)


def likeness(a: str | Column, b: str | Column) -> Column:
    """The cosine between two texts' terms as their fingerprints tell it: 1 for
    equal fingerprints, about 0 for texts without common terms."""
    return F.greatest(F.lit(0.0), F.cos(F.lit(float(np.pi)) * distance(a, b) / BITS))


def close_links(blocks: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the fingerprints that are connected by steps
    of at most ``radius`` bits.  What a pivot reaches is linked to it; only what
    lies within twice the radius of it can reach these."""
    words = np.ascontiguousarray(blocks.astype(np.uint32)).view(np.uint64)
    away = lambda i, of: np.bitwise_count(words[of] ^ words[i]).sum(axis=1, dtype=np.int64)
    left, a, b = np.arange(len(words)), [], []
    while len(left) > 1:
        pivot, others = left[0], left[1:]
        far = away(pivot, others)
        core, left = others[far <= radius], others[far > radius]
        a += [np.full(len(core), pivot)]
        b += [core]
        if len(core):
            for x in others[(far > radius) & (far <= 2 * radius)]:
                near = np.flatnonzero(away(x, core) <= radius)
                a += [core[near[:1]]]
                b += [np.full(len(near[:1]), x)]
    none = [np.zeros(0, np.int64)]
    return np.concatenate(a or none), np.concatenate(b or none)


def close_groups(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """``print`` and ``group`` of every distinct fingerprint in ``prints``
    (column ``print``): those connected by steps of at most ``radius`` bits
    share a group.  ``radius`` is less than ``BLOCKS``.

    Copies are one fingerprint here, so a text repeated in a third of all rows
    is one entry.  An entry of the tables with over ``tile`` fingerprints is cut
    into parts, and each two parts are compared in a task of their own.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {RADIUS}")
    path = folder(prints.sparkSession, "fingerprints")
    known = saved(prints.select("print").distinct().withColumn("node", F.xxhash64("print")), f"{path}/prints")
    entries = known.select("node", "print", F.posexplode("print").alias("table", "block"))
    sizes = entries.groupBy("table", "block").agg(F.count("*").alias("n")).where("n > 1").withColumn("parts", F.ceil(F.col("n") / tile))
    dealt = entries.join(sizes, ["table", "block"]).withColumn("own", F.pmod(F.xxhash64("node", "table"), F.col("parts")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = dealt.select("table", "block", "own", "node", "print", other.alias("other"))
    key = F.xxhash64("table", "block", F.least("own", "other"), F.greatest("own", "other")).alias("entry")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "entry"):
            table = table.combine_chunks()
            entry, node = table.column("entry").to_numpy(), table.column("node").to_numpy()
            blocks = np.concatenate([c.flatten().to_numpy() for c in table.column("print").chunks]).reshape(-1, BLOCKS)
            cuts = np.concatenate([[0], np.flatnonzero(entry[1:] != entry[:-1]) + 1, [len(entry)]])
            pairs = cuts[:-1][np.diff(cuts) == 2]
            near = pairs[np.bitwise_count((blocks[pairs] ^ blocks[pairs + 1]).astype(np.uint64)).sum(axis=1, dtype=np.int64) <= radius]
            a, b = [near], [near + 1]
            for k in np.flatnonzero(np.diff(cuts) > 2):
                x, y = close_links(blocks[cuts[k]: cuts[k + 1]], radius)
                a.append(x + cuts[k])
                b.append(y + cuts[k])
            yield pa.RecordBatch.from_pydict({"a": node[np.concatenate(a)], "b": node[np.concatenate(b)]})

    links = dealt.select(key, "node", "print").repartition("entry").sortWithinPartitions("entry").mapInArrow(compare, "a long, b long").distinct()
    groups = connected(saved(links, f"{path}/links"), path)
    return known.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("group"))
