"""Drawing documents towards a target distribution, by importance resampling.

A document's weight is the mean gain of its word runs: how much likelier the
target texts are to hold them than the documents are.  Runs are counted in
hashed buckets over all texts.  Gumbel noise from a hash of the id turns the
highest scores into a sample that any rerun repeats.

The texts are taken apart by Arrow's own kernels: lower-casing, splitting and
dictionary encoding of a whole batch at once, so that Python only sees each
distinct word or word run of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.llm import textscan as ts
from sparklake.llm.common import folder, ranked, saved
from sparklake.sources.tables import read_table

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all that is no digit, letter or character beyond ASCII, once lower-cased
BUCKETS = 10_000
LENGTH = 1  # words of the longest run that counts
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024


def run_buckets(column: pa.Array, length: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of 1 to ``length`` words, in the order of
    the texts for each length, and the number of words per text."""
    words = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(column, "")), BETWEEN)
    text, flat = pc.list_parent_indices(words), pc.list_flatten(words)
    full = pc.not_equal(flat, "")
    text, coded = text.filter(full).to_numpy(), flat.filter(full).dictionary_encode()
    runs, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    single, spelled, found, owner = runs, names, [], []
    for n in range(1, length + 1):
        if n > 1:  # a run is the run before it and one more word of the same text
            same = text[n - 1:] == text[: len(text) - n + 1]
            both = np.where(same, runs[: len(same)] * len(names) + single[n - 1:], -1)
            distinct, runs = np.unique(both, return_inverse=True)
            spelled = pc.binary_join_element_wise(spelled.take(pa.array(np.maximum(distinct, 0) // max(1, len(names)))), names.take(pa.array(np.maximum(distinct, 0) % max(1, len(names)))), " ")
        else:
            same = np.ones(len(text), bool)
        codes = np.array([crc32(x) % buckets for x in spelled.cast(pa.binary()).to_pylist()], np.int64)
        found.append(codes[runs[same]])
        owner.append(text[: len(same)][same])
    return np.concatenate(found), np.concatenate(owner), np.bincount(text, minlength=len(column))


def bucket_counts(texts: DataFrame, length: int, buckets: int) -> np.ndarray:
    """Occurrences per bucket over all texts: a table of ``buckets`` numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for a, b in ts.pieces(batch.column("text")):
                total += np.bincount(run_buckets(batch.column("text").slice(a, b - a), length, buckets)[0], minlength=buckets)
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": bucket, "n": total[bucket]})

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def draw_towards(docs: DataFrame, target: DataFrame, length: int = LENGTH, buckets: int = BUCKETS, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every
    document (``doc_id``, ``text``).

    ``rank`` counts the drawn documents from 1, highest score first, ties to
    smaller ids; it is null for the others.  ``percent`` of the documents with
    at least ``least_words`` words are drawn, rounded down.  A null or empty
    text, or one without words, has weight 0; a null id draws like an empty one
    and comes last among ties.  Repeated rows are drawn each on its own.  With
    no target texts every gain is what smoothing leaves.
    """
    path = folder(docs.sparkSession, "targeting")
    s, t = bucket_counts(docs, length, buckets).astype(float), bucket_counts(target, length, buckets).astype(float)
    gains = np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in ts.pieces(batch.column("text")):
                part = batch.slice(a, b - a)
                found, text, words = run_buckets(part.column("text"), length, buckets)
                order = np.argsort(text, kind="stable") if length > 1 else slice(None)
                n = np.bincount(text, minlength=b - a)
                sums = np.concatenate([[0], np.cumsum(shared.value[found[order]])])
                ends = np.cumsum(n)
                weight = (sums[ends] - sums[ends - n]) // np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(words.astype(np.int64)), pa.array(weight)], names=["doc_id", "n_features", "words", "weight"])

    told = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weigh, "doc_id long, n_features long, words long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296)))
    told = saved(told.withColumn("score", F.col("weight") + noise).withColumn("fit", F.col("words") >= least_words), f"{path}/scores")
    order = ranked(told, f"{path}/order", [F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id")])
    keep = order.where("fit").count() * percent // 100
    return order.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") < keep, F.col("rank") + 1).alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn towards the benchmark's texts."""
    return draw_towards(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
