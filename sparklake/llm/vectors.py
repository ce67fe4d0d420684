"""Nearest vectors of a query set: exact, and by a forest of hash prefixes.

Both deal vectors into shards and queries into tiles of bounded size, work on
one shard and one tile at a time, keep only a query's best few of the shard,
and merge these lists as a tree.  Vectors of different lengths have no product
and never meet.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.llm.common import folder, saved
from sparklake.sources.tables import read_table

SHARD = 8192
TILE = 2048
FAN = 64
EXACT = 2.0 ** 53
LIMIT = (1 << 63) - 1
TREES = 64
BITS = 24
CANDIDATES = 0.008  # share of a shard that a query takes from each tree, on average


def usable(vectors: DataFrame, zero: bool) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors without null or non-finite
    components (and, if not ``zero``, not all zero).  Of rows sharing an id the
    smallest vector counts; rows without an id take no part."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    if not zero:
        fine &= F.exists("embedding", lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & fine & (F.size("embedding") > 0)).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))


def search(vectors: DataFrame, asks: Column, best: Callable, score: str, k: int, path: str) -> DataFrame:
    """The ``k`` best vectors of every vector that ``asks``, apart from
    itself: ``query_id``, ``rank``, ``vec_id`` and ``score``.  ``best`` gets the
    ids and vectors of a shard and of a tile and returns the best of the shard
    for each query: index of the query, index of the vector and score."""
    vectors = saved(vectors.withColumn("size", F.size("embedding")), f"{path}/vectors")
    queries = vectors.where(asks)
    shards, tiles = (max(1, -(-df.count() // most)) for df, most in ((vectors, SHARD), (queries, TILE)))
    deal = lambda own, n, other, m: [F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias(other)]
    left = vectors.select("size", "vec_id", "embedding", *deal("shard", shards, "tile", tiles))
    right = queries.select(*[F.col(c).alias(c) for c in ("size", "vec_id", "embedding")], *deal("tile", tiles, "shard", shards))
    keys = ["size", "shard", "tile"]

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by("vec_id").combine_chunks()
        flat = pa.concat_arrays([c.flatten() for c in table.column("embedding").chunks]).to_numpy()
        return table.column("vec_id").to_numpy(), flat.astype(np.float64).reshape(len(table), -1)

    def tile(a: pa.Table, b: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64 if score == "long" else float))]
        if a.num_rows and b.num_rows:
            ids, x = arrays(a)
            asked, q = arrays(b)
            found = [(asked[i], ids[j], s) for i, j, s in best(ids, x, asked, q)]
        query, vec, value = (np.concatenate(c) for c in zip(*found))
        part = (a if a.num_rows else b).column("shard")[0].as_py()
        return pa.table({"query_id": query, "part": np.full(len(query), part), "vec_id": vec, "lost": -value})

    lists = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(tile, f"query_id long, part long, vec_id long, lost {score}")
    while True:
        lists = lists.groupBy("query_id", F.floor(F.col("part") / FAN).alias("part")).agg(F.slice(F.sort_array(F.collect_list(F.struct("lost", "vec_id"))), 1, k).alias("top"))
        shards = -(-shards // FAN)
        if shards == 1:
            break
        lists = lists.select("query_id", "part", F.inline("top"))
    ranked = lists.select("query_id", F.posexplode("top").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.lost")).alias("score"))


def select_best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of each row's ``k`` largest scores, ties to
    smaller ids; ``own`` marks what does not count."""
    ranked = np.where(own, -np.inf if scores.dtype.kind == "f" else -LIMIT - 1, scores)
    least = np.partition(ranked, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
    row, column = np.nonzero((ranked >= least[:, None]) & ~own)
    order = np.lexsort((ids[column], -scores[row, column].astype(scores.dtype), row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k], scores[row, column][place < k]


def integer_products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers.  Those that doubles could round
    are taken with Python's integers and kept within 64 bits."""
    top = np.abs(q).max() if len(q) else 0
    wide = np.abs(x).max(axis=1) * top * x.shape[1] >= EXACT
    out = np.zeros((len(q), len(x)), np.int64)
    out[:, ~wide] = (q @ x[~wide].T).astype(np.int64)
    if wide.any():
        whole = lambda v: np.array([[int(c) for c in r] for r in v], dtype=object)
        out[:, wide] = np.clip(whole(q) @ whole(x[wide]).T, -LIMIT, LIMIT).astype(np.int64)
    return out


def exact_top(vectors: DataFrame, asks: Column, k: int, scale: int = 256) -> DataFrame:
    """Exact search by the inner product of ``floor(scale * x)``: tiles of
    matrix products, each query's best few per tile, merged as a tree."""

    def best(ids, x, asked, q):
        x, q = np.floor(scale * x), np.floor(scale * q)
        for a in range(0, len(q), 256):
            scores = integer_products(q[a: a + 256], x)
            i, j, s = select_best(scores, ids, asked[a: a + 256, None] == ids, k)
            yield i + a, j, s

    return search(usable(vectors, zero=True), asks, best, "long", k, folder(vectors.sparkSession, "exact"))


class PrefixForest:
    """Sorted arrays of hash strings, one array per tree.

    A bit tells on which side of a random plane a vector lies, so near vectors
    share long prefixes.  A last component that brings all vectors to one
    length turns the largest inner product into the smallest angle.
    """

    def __init__(self, x: np.ndarray, trees: int, bits: int):
        self.size = len(x)
        length = np.einsum("ij,ij->i", x, x)
        x = np.concatenate([x, np.sqrt(length.max() - length)[:, None]], axis=1) / np.sqrt(length.max())
        self.planes = np.random.default_rng(7).standard_normal((trees, x.shape[1], bits))
        self.center = x.mean(axis=0)
        strings = self.hash(x)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)
        self.bits = bits

    def hash(self, x: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(self.planes.shape[2])[::-1]
        return np.stack([((x - self.center) @ p > 0) @ weights for p in self.planes])

    def candidates(self, q: np.ndarray, least: int, k: int, own: np.ndarray):
        """Indexes of vectors for every query: from the longest prefix that a
        tree shares with it, all trees go up one bit at a time until ``least``
        matches are found, and ``k`` different vectors (or all) besides the
        query's ``own``, which is -1 if it is not in the forest."""
        q = np.concatenate([q / np.maximum(np.linalg.norm(q, axis=1), 1e-300)[:, None], np.zeros((len(q), 1))], axis=1)
        strings = self.hash(q)
        low, high = np.zeros((2, len(self.strings), len(q)), np.int64)
        high[:] = self.size
        open_, level = np.ones(len(q), bool), np.zeros(len(q), np.int64)
        for shared in range(self.bits, -1, -1):
            rest = self.bits - shared
            first, level[open_] = (strings[:, open_] >> rest) << rest, rest
            for t, (row, f) in enumerate(zip(self.strings, first)):
                low[t, open_], high[t, open_] = np.searchsorted(row, f), np.searchsorted(row, f + (1 << rest))
            open_ &= (high - low).sum(axis=0) < least
            if not open_.any():
                break
        for i in range(len(q)):
            wanted = min(k, self.size - (own[i] >= 0))
            while True:
                seen = np.zeros(self.size, bool)
                for t, order in enumerate(self.order):
                    seen[order[low[t, i]: high[t, i]]] = True
                if own[i] >= 0:
                    seen[own[i]] = False
                if np.count_nonzero(seen) >= wanted:
                    break
                level[i] += 1  # many trees found the same few
                for t, row in enumerate(self.strings):
                    f = (strings[t, i] >> level[i]) << level[i]
                    low[t, i], high[t, i] = np.searchsorted(row, f), np.searchsorted(row, f + (1 << level[i]))
            yield np.flatnonzero(seen)


def forest_top(vectors: DataFrame, asks: Column, k: int, trees: int = TREES, bits: int = BITS, share: float = CANDIDATES) -> DataFrame:
    """Approximate search by inner product: every vector is in the forest of
    its shard; queries score only the candidates that the forest gives.  A query
    gets ``k`` vectors, or all others if they are fewer, also among copies."""

    def best(ids, x, asked, q):
        forest = PrefixForest(x, trees, bits)
        least = trees * max(k, int(share * len(x)))
        at = np.minimum(np.searchsorted(ids, asked), len(ids) - 1)
        for i, near in enumerate(forest.candidates(q, least, k, np.where(ids[at] == asked, at, -1))):
            if len(near):
                scores = np.einsum("ij,j->i", x[near], q[i])[None]
                _, j, s = select_best(scores, ids[near], np.zeros((1, len(near)), bool), k)
                yield np.full(len(j), i), near[j], s

    return search(usable(vectors, zero=False), asks, best, "double", k, folder(vectors.sparkSession, "forest"))


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding."""
    return exact_top(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def forest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest found of every 20th embedding."""
    return forest_top(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
