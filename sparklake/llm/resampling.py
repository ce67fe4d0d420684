"""Choosing documents that look like good ones, by importance resampling.

Two generative models of hashed words and word pairs, one of documents labelled
good and one of all documents, give every document the log of how much more
likely good text is to hold it.  Adding Gumbel noise to these weights and
keeping the largest is a sample without replacement in proportion to them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.llm import textscan as ts
from sparklake.llm.common import doc_key, folder, saved, twin_key
from sparklake.sources.tables import read_table

BITS = 17
SAMPLE = 60_000  # labelled documents used at most, chosen by a hash of their ids
SMOOTH = 1.0  # added to each slot's count, spread like the counts of all text
BINS = 4096


def gram_slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of all words and pairs of neighbouring words, and their text."""
    data, bounds = ts.buffers(column)
    start, end, of = ts.words(data, bounds)
    words = ts.word_hashes(data, start, end)
    text = np.repeat(np.arange(len(of) - 1), np.diff(of))
    pair = np.flatnonzero(text[1:] == text[:-1])
    both = ts.mix(words[pair] * ts.U64(3) + words[pair + 1])
    return (np.concatenate([words, both]) >> ts.U64(64 - BITS)).astype(np.int64), np.concatenate([text, text[pair]])


def gram_counts(docs: DataFrame) -> np.ndarray:
    """Counts of all slots over all ``docs``: a table of fixed size."""

    def count(batches):
        total = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for a, b in ts.pieces(batch.column("text")):
                total += np.bincount(gram_slots(batch.column("text").slice(a, b - a))[0], minlength=len(total))
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": slot, "n": total[slot]})

    found = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << BITS)
    out[found["slot"].to_numpy()] = found["n"].to_numpy()
    return out


def top_threshold(keys: DataFrame, keep: int) -> float:
    """The ``keep``-th largest ``key``, by histograms of ever smaller ranges."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while keep > 0 and high > low and (high - low) / BINS > 1e-12 * max(1.0, abs(low), abs(high)):
        width = (high - low) / BINS
        inside = keys.where((F.col("key") >= low) & (F.col("key") <= high))
        bins = dict(inside.groupBy(F.least(F.floor((F.col("key") - low) / width), F.lit(BINS - 1)).alias("bin")).count().collect())
        for b in sorted(bins, reverse=True):
            if bins[b] >= keep:
                break
            keep -= bins[b]
        low, high = low + b * width, min(high, low + (b + 1) * width)
        if bins[b] == keep:
            break
    return low


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``log_weight`` and ``key`` of the documents drawn.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  ``share`` of all
    documents is drawn, by default the share of good ones among the labelled.
    A null or empty text has weight 0; repeated rows are drawn together.
    Without labels every document is drawn.
    """
    path = folder(docs.sparkSession, "resampling")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id", F.lit(2)), "doc_id").limit(sample)
    if share is None:
        share = known.agg(F.avg((F.col("quality") > 0).cast("double"))).first()[0]
        share = 1.0 if share is None else share
    good = gram_counts(docs.select("doc_id", "text").join(F.broadcast(chosen.where("quality > 0").select("doc_id")), "doc_id"))
    every = gram_counts(docs)
    base = (every + 0.01) / (every + 0.01).sum()
    prior = SMOOTH * len(base) * base
    ratio = np.log((good + prior) / (good + prior).sum()) - np.log(base) if good.sum() else np.zeros(len(base))
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def weigh(batches):
        for batch in batches:
            for a, b in ts.pieces(batch.column("text")):
                part = batch.slice(a, b - a)
                slots, text = gram_slots(part.column("text"))
                weight = np.bincount(text, shared.value[slots], minlength=b - a).astype(float)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("draw"), pa.array(weight)], names=["doc_id", "draw", "log_weight"])

    draw = (F.pmod(F.xxhash64(doc_key(), twin_key()), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    told = docs.select(F.col("doc_id").cast("long"), draw.alias("draw"), "text").mapInArrow(weigh, "doc_id long, draw double, log_weight double")
    told = saved(told.select("doc_id", "log_weight", (F.col("log_weight") - F.log(-F.log("draw"))).alias("key")), f"{path}/keys")
    keep = round(share * told.count())
    return told.where(F.col("key") >= top_threshold(told, keep)) if keep else told.limit(0)


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn towards those labelled good."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
