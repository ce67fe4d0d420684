"""What the text operators share: document identity and saved steps.

A document is a distinct pair of ``doc_id`` and text.  Tables may repeat a row
or give one id to several texts; copies of one row are one document (each copy
gets the same result), and texts sharing an id are ordered by a hash of the
text.  A null id counts as the largest id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.deploy import ship_package
from sparklake.sources.tables import workspace

NO_ID = (1 << 63) - 1
TWIN_BITS = 24


def folder(spark: SparkSession, name: str) -> str:
    """A new folder of this run in the shared checkpoint directory."""
    ship_package(spark)
    return workspace(spark, name)


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back: later steps do not recompute it, also
    when executors are lost."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def doc_key(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def twin_key(text: str = "text", bits: int = TWIN_BITS) -> Column:
    """Tells apart texts that share an id."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 64 - bits)


def keyed(docs: DataFrame, *more: str | Column, bits: int = TWIN_BITS) -> DataFrame:
    """``doc``, ``twin`` and ``text`` of every document, and ``more``."""
    return docs.select(*more, doc_key().alias("doc"), twin_key(bits=bits).alias("twin"), F.coalesce("text", F.lit("")).alias("text"))


def ranked(df: DataFrame, path: str, keys: list[str | Column], ties: tuple[str | Column, ...] = (), keep: tuple[str | Column, ...] = ("*",)) -> DataFrame:
    """The columns ``keep`` and ``rank``, the row's number (from 0) in the order
    of ``keys`` and, among equal ones, of ``ties``.

    Tasks sort one range of ``keys`` each and number their own rows; how many
    rows come before a range is a sum over one number per task, so no task sees
    a whole table or a whole hot key.
    """
    dealt = df.repartitionByRange(*keys).sortWithinPartitions(*keys, *ties)
    dealt = saved(dealt.select(*keep, F.monotonically_increasing_id().alias("_at")), path)
    part, row = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before, total = [], 0
    for p, n in sorted(dealt.groupBy(part).count().collect()):
        before.append((p, total))
        total += n
    before = F.broadcast(df.sparkSession.createDataFrame(before, "_part long, _before long"))
    return dealt.join(before, part == F.col("_part")).withColumn("rank", F.col("_before") + row).drop("_at", "_part", "_before")


def connected(links: DataFrame, path: str) -> DataFrame:
    """Connected components of ``links(a, b)``: ``node`` and ``component``,
    the smallest node that links reach.

    Every round gives a node the smallest label among its neighbours, then the
    label of its label, so long chains halve.  Minima are combined before each
    shuffle; Spark splits the links of a hub where one task would get too many.
    """
    spark = links.sparkSession
    both = saved(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a <> b").distinct(), f"{path}/both")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), f"{path}/labels0")
    step = 0
    while True:
        step += 1
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("before"), F.least("component", "near").alias("mid"))
        jump = labels.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        after = lower.join(jump, "mid").select("node", "before", F.least("mid", "far").alias("component"))
        after = saved(after, f"{path}/labels{step}")
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels


def empty_like(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def whole_groups(batches, column: str):
    """Tables of complete groups from rows sorted by ``column``: the last
    group of a batch waits for the next one."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(column).to_numpy()
        if waiting and keys[0] != waiting[-1].column(column)[-1].as_py():
            yield pa.Table.from_batches(waiting)
            waiting = []
        cut = 0 if keys[0] == keys[-1] else int(np.flatnonzero(keys != keys[-1])[-1]) + 1
        if cut:
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)
