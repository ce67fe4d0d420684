"""Exact Jaccard join of documents on word shingles, by pivots and regions.

The Jaccard distance is a metric, so a pivot splits its surroundings exactly:
documents within the linking distance of the pivot are linked to it (its
core), only documents within twice that distance can link to a core document
(the boundary, which is replicated), and what lies beyond the core forms the
next region.  Regions are joined this way again and again until nothing is
left, in memory where a region is small and as Spark jobs where it is not.

Most documents of a corpus are at distance 1 from each other, where no pivot
document tells them apart.  The first regions therefore come from single
shingles: two documents that link must share one of the rarest fifth of their
shingles, so each such shingle holds a region, split where sizes leave a gap
too wide for a link, and the region's smallest document is its first pivot.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.llm import textscan as ts
from sparklake.llm.common import NO_ID, connected, empty_like, folder, keyed, saved, whole_groups
from sparklake.sources.tables import read_table

WIDTH = 5
PERCENT = 80
COUNTER_BITS = 18
REGION_SHINGLES = 4_000_000
REGION_DOCS = 20_000


class Shingles(NamedTuple):
    """Shingles text by text, the texts' bounds in them, the hashes of all
    words, and which of them, from ``first`` to ``last``, each shingle holds."""

    codes: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    first: np.ndarray
    last: np.ndarray


def shingles(column: pa.Array, width: int) -> Shingles:
    """All shingles of every text.  A text with fewer words than ``width`` has
    its whole word sequence as its one shingle; a text without words has none."""
    data, bounds = ts.buffers(column)
    start, end, of = ts.words(data, bounds)
    words = ts.word_hashes(data, start, end, lower=True)
    n = np.diff(of)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    ends = np.cumsum(count)
    first = np.arange(count.sum()) + np.repeat(of[:-1] - ends + count, count)
    last = first + np.repeat(np.minimum(width, n), count)
    return Shingles(ts.span_hash(ts.prefix_hash(words), first, last), np.concatenate([[0], ends]), words, first, last)


def shingle_sets(column: pa.Array, width: int) -> Shingles:
    """The distinct :func:`shingles` of every text."""
    codes, bounds, words, first, last = shingles(column, width)
    text = np.repeat(np.arange(len(column)), np.diff(bounds))
    order = np.lexsort((codes, text))
    codes, text = codes[order], text[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    order = order[new]
    return Shingles(codes[new], np.searchsorted(text[new], np.arange(len(column) + 1)), words, first[order], last[order])


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes >> ts.U64(64 - COUNTER_BITS)).astype(np.int64)


def _scan(batches: Iterator[pa.RecordBatch], width: int, read=shingle_sets):
    for batch in batches:
        texts = batch.column("text")
        for a, b in ts.pieces(texts):
            yield batch.slice(a, b - a), read(texts.slice(a, b - a), width)


def frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How often shingles (first row) and words (second row) occur in all
    documents, in tables of fixed size.  Partial tables are added up in a few
    tasks before the last sum."""
    shape = 2, 1 << COUNTER_BITS

    def count(batches):
        total = np.zeros(shape, np.int64)
        for _, found in _scan(batches, width, shingles):
            total += [np.bincount(_slot(codes), minlength=shape[1]) for codes in (found.codes, found.words)]
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    def add(batches):
        total = np.zeros(shape, np.int64)
        for batch in batches:
            for blob in batch.column(0):
                total += np.frombuffer(blob.as_buffer(), np.int64).reshape(shape)
        yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

    parts = docs.select("text").mapInArrow(count, "counts binary").repartition(8).mapInArrow(add, "counts binary")
    return sum((np.frombuffer(r.counts, np.int64).reshape(shape) for r in parts.toLocalIterator()), np.zeros(shape, np.int64))


def commonness(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """What tells how often a shingle occurs, as logarithms in steps of 1/16.

    In a large corpus every slot of the shingle table holds thousands of single
    shingles, so a slot tells of a common one only by what it has beyond the
    others and their usual spread (first array).  What chance makes common
    shows in its words: the expected count is the number of words (the last
    value) times each word's share (second array, negative)."""
    step = lambda x: np.round(16 * np.log2(x)).astype(np.int32)
    shingles, words = counts
    usual = np.median(shingles)
    total = max(1, int(words.sum()))
    return step(np.maximum(shingles - usual - np.sqrt(usual), 2.0**-64)), step(np.maximum(words, 1) / total), int(step(total))


def describe_sets(docs: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """Per document: shingle set size, a hash of the set and the rare shingles
    of which two linked documents share at least one."""
    beyond, share, total_words = commonness(counts)

    def scan(batches):
        for batch, found in _scan(batches, width):
            codes, bounds = found.codes, found.bounds
            n = np.diff(bounds)
            text = np.repeat(np.arange(len(n)), n)
            total = np.zeros(len(codes) + 1, ts.U64)
            np.cumsum(ts.mix(codes + ts.U64(1)), out=total[1:])
            whole = ts.mix(total[bounds[1:]] - total[bounds[:-1]] + n.astype(ts.U64))
            shares = np.concatenate([[0], np.cumsum(share[_slot(found.words)], dtype=np.int64)])
            expected = total_words + shares[found.last] - shares[found.first]
            order = np.lexsort((codes, np.maximum(beyond[_slot(codes)], expected), text))
            place = np.arange(len(codes)) - bounds[:-1][text]
            keep = np.where(n > 0, n - -(-n * percent // 100) + 1, 0)
            rare = codes[order][place < keep[text]].view(np.int64)
            ends = np.concatenate([[0], np.cumsum(keep)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("twin"), pa.array(n.astype(np.int64)), pa.array(whole.view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(rare))],
                names=["doc", "twin", "n", "whole", "rare"])

    return docs.mapInArrow(scan, "doc long, twin long, n long, whole long, rare array<long>")


def first_regions(sets: DataFrame, percent: int) -> DataFrame:
    """``pivot`` and ``node`` for every document of a region and its pivot."""

    def pivots(batches):
        last = None
        for batch in batches:
            shingle, n, node = (batch.column(i).to_numpy() for i in range(3))
            if not len(node):
                continue
            new = np.ones(len(node), bool)
            new[1:] = (shingle[1:] != shingle[:-1]) | (n[:-1] * 100 < n[1:] * percent)
            if last is not None:
                new[0] = shingle[0] != last[0] or last[1] * 100 < n[0] * percent
            at = np.maximum.accumulate(np.where(new, np.arange(len(node)), -1))
            pivot = np.where(at < 0, last[2] if last is not None else 0, node[at])
            last = shingle[-1], n[-1], pivot[-1]
            yield pa.RecordBatch.from_pydict({"pivot": pivot[~new], "node": node[~new]})

    members = sets.select(F.explode("rare").alias("shingle"), "n", "node").repartition("shingle").sortWithinPartitions("shingle", "n", "node")
    return members.mapInArrow(pivots, "pivot long, node long").distinct()


def region_links(nodes: np.ndarray, codes: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the documents that are connected in the
    region, one for each document that is joined to others.

    A pivot is compared only with documents that nothing has reached yet.  Its
    core is reached through it and takes its turn as pivots, but only while a
    document of the boundary is still to be reached.  Documents whose shingles
    are common in the region come first: they have the largest cores, so a large
    group of near copies costs few comparisons."""
    size = np.diff(bounds)
    _, codes = np.unique(codes, return_inverse=True)
    wide = 2 * percent - 100  # similarity at twice the linking distance
    links: list[tuple[int, int]] = []
    left, listed = np.ones(len(nodes), bool), 0
    typical = np.diff(np.append(0, np.cumsum(np.bincount(codes)[codes]))[bounds]) / size

    def shared(i: int) -> np.ndarray:
        mine = codes[bounds[i]: bounds[i + 1]]
        lo, hi = np.searchsorted(own, mine), np.searchsorted(own, mine, side="right")
        runs = hi - lo
        at = np.repeat(lo - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        return np.bincount(owner[at], minlength=len(nodes))

    def similar(i: int, common: np.ndarray, others: np.ndarray, least: int) -> np.ndarray:
        return common[others] * 100 >= least * (size[i] + size[others] - common[others])

    for first in np.lexsort((nodes, -typical)):
        if not left[first]:
            continue
        left[first] = False
        turns = [(first, None)]
        while turns:
            pivot, edge = turns.pop()
            if edge is not None and not (edge & np.packbits(left)).any():
                continue
            others = np.flatnonzero(left)
            if not len(others):
                return links
            if not listed or len(others) < 0.7 * listed:
                # which documents still to be reached hold a shingle
                owner = np.repeat(others, size[others])
                own = np.concatenate([codes[bounds[i]: bounds[i + 1]] for i in others])
                order = np.argsort(own, kind="stable")
                own, owner, listed = own[order], owner[order], len(others)
            common = shared(pivot)
            near = similar(pivot, common, others, percent)
            core, rest = others[near], others[~near]
            links += [(int(nodes[pivot]), int(nodes[x])) for x in core]
            left[core] = False
            boundary = np.zeros(len(nodes), bool)
            boundary[rest[similar(pivot, common, rest, wide)]] = True
            if boundary.any():
                edge = np.packbits(boundary)
                turns += [(x, edge) for x in core[np.argsort(typical[core])]]
    return links


def _sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes = table.column("node").to_numpy()
    blobs = [np.frombuffer(x.as_buffer(), ts.U64) for x in table.column("codes")]
    return nodes, np.concatenate(blobs), np.concatenate([[0], np.cumsum([len(b) for b in blobs])])


def _sets_of_texts(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    found = [shingle_sets(column.slice(a, b - a), width) for a, b in ts.pieces(column)]
    sizes = np.concatenate([np.diff(f.bounds) for f in found])
    return np.concatenate([f.codes for f in found]), np.concatenate([[0], np.cumsum(sizes)])


def with_codes(members: DataFrame, width: int) -> DataFrame:
    """Shingle sets in place of texts."""

    def codes(batches):
        for batch, found in _scan(batches, width):
            blobs = pa.array([found.codes[a:b].tobytes() for a, b in zip(found.bounds[:-1], found.bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("region"), batch.column("node"), blobs], names=["region", "node", "codes"])

    return members.mapInArrow(codes, "region long, node long, codes binary")


def join_regions(rows: DataFrame, percent: int, width: int = 0) -> DataFrame:
    """Links within small regions, each joined in one task.  Rows hold texts,
    which shuffle smaller than their shingles, or shingle sets."""

    def join(batches):
        for table in whole_groups(batches, "region"):
            nodes, region = table.column("node").to_numpy(), table.column("region").to_numpy()
            codes, bounds = _sets_of_texts(table.column("text"), width) if width else _sets(table)[1:]
            cuts = [0, *(np.flatnonzero(region[1:] != region[:-1]) + 1), len(region)]
            links = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                links += region_links(nodes[a:b], codes[bounds[a]: bounds[b]], bounds[a: b + 1] - bounds[a], percent)
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return rows.repartition("region").sortWithinPartitions("region").mapInArrow(join, "a long, b long")


def divide_regions(rows: DataFrame, percent: int, most: int, path: str) -> DataFrame:
    """Links within regions too large for one task.

    Each round takes one pivot per region, links its core to it, joins the
    core with the boundary in blocks, and goes on with what lies beyond the
    core.  A region from which a pivot takes less than a tenth is joined in
    blocks at once, so the rounds stay few.
    """
    spark = rows.sparkSession
    links, step = empty_like(spark, "a long, b long"), 0
    block = max(1, most // 2)

    def blocks(left: DataFrame, right: DataFrame) -> DataFrame:
        """All of ``left`` with all of ``right``, region by region, in tasks of
        at most about ``most`` documents."""
        parts = lambda df: df.groupBy("region").agg(F.ceil(F.count("*") / block).alias("parts"))
        cut = lambda df, own: df.join(parts(df), "region").withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts"))).drop("parts").join(
            parts(own).withColumnRenamed("parts", "across"), "region").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("across") - 1)))
        a = cut(left, right).select(F.xxhash64("region", "own", "other").alias("region"), "node", "codes")
        b = cut(right, left).select(F.xxhash64("region", "other", "own").alias("region"), "node", "codes")
        return join_regions(a.union(b).dropDuplicates(["region", "node"]), percent)

    def distances(region: pa.Table, pivot: pa.Table) -> pa.Table:
        nodes, codes, bounds = _sets(region)
        mine = np.frombuffer(pivot.column("codes")[0].as_buffer(), ts.U64)
        common = np.add.reduceat(np.append(np.isin(codes, mine), False), bounds[:-1]) if len(codes) else np.zeros(len(nodes), int)
        union = len(mine) + np.diff(bounds) - common
        core, edge = common * 100 >= percent * union, common * 100 >= (2 * percent - 100) * union
        return region.append_column("pivot", pa.array(np.full(len(nodes), pivot.column("node")[0].as_py()))).append_column("near", pa.array(np.where(core, 0, np.where(edge, 1, 2))))

    while not rows.isEmpty():
        step += 1
        pivots = rows.groupBy("region").agg(F.min_by(F.struct("node", "codes"), F.struct(F.xxhash64("node"), "node")).alias("p"), F.ceil(F.count("*") / most).alias("parts"))
        pivots = saved(pivots.select("region", "parts", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "p.node", "p.codes"), f"{path}/pivots{step}")
        dealt = rows.join(pivots.where("part = 0").select("region", "parts"), "region").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
        told = dealt.select("region", "part", "node", "codes").groupBy("region", "part").cogroup(pivots.select("region", "part", "node", "codes").groupBy("region", "part")).applyInArrow(
            lambda a, b: distances(a, b) if a.num_rows else a.append_column("pivot", pa.array([], pa.int64())).append_column("near", pa.array([], pa.int64())),
            "region long, part long, node long, codes binary, pivot long, near long")
        told = saved(told, f"{path}/told{step}")
        core, beyond = told.where("near = 0"), told.where("near > 0")
        found = core.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
        found = found.union(blocks(core, told.where("near = 1")))
        slow = told.groupBy("region").agg(F.avg((F.col("near") == 0).cast("double")).alias("taken"), F.sum((F.col("near") > 0).cast("long")).alias("still"))
        ends = slow.where((F.col("still") > most) & (F.col("taken") < 0.1)).select("region")
        stuck = beyond.join(ends, "region", "left_semi")
        found = found.union(blocks(stuck, stuck))
        small = beyond.join(slow.where(F.col("still") <= most).select("region"), "region", "left_semi")
        found = found.union(join_regions(small.select("region", "node", "codes"), percent))
        links = links.union(saved(found, f"{path}/found{step}"))
        go_on = slow.where((F.col("still") > most) & (F.col("taken") >= 0.1)).select("region")
        rows = saved(beyond.join(go_on, "region", "left_semi").select("region", "node", "codes"), f"{path}/rows{step}")
    return links


def jaccard_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, region_docs: int = REGION_DOCS) -> DataFrame:
    """Group documents connected by Jaccard similarity of at least
    ``percent`` / 100 on ``width``-word shingles.

    Returns ``doc`` (the id, the largest long for a null one), ``twin`` (tells
    apart texts sharing an id), ``n`` (set size), ``component`` (smallest
    ``doc`` of the group) and ``group``, which tells groups apart also where
    documents share ids.  Texts that are null or without words are linked with
    nothing and have no ``group``; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = folder(spark, "jaccard")
    texts = keyed(docs, bits=64)
    counts = frequencies(texts, width)
    sets = saved(describe_sets(texts, counts, width, percent), f"{path}/sets")
    # documents with the same set are one node, named by a hash of the set
    full = sets.where("n > 0").groupBy(F.col("whole").alias("node"))
    near = saved(first_regions(full.agg(F.first("n").alias("n"), F.first("rare").alias("rare")), percent), f"{path}/regions")
    rows = near.union(near.select("pivot", F.col("pivot").alias("node")).distinct())
    wanted = rows.groupBy("node").agg(F.collect_list("pivot").alias("regions"))
    wanted = saved(wanted.join(full.agg(F.first("n").alias("n"), F.min(F.struct("doc", "twin")).alias("rep")), "node"), f"{path}/wanted")

    told = texts.join(wanted.select("node", "regions", "rep.doc", "rep.twin"), ["doc", "twin"]).dropDuplicates(["doc", "twin"])
    members = told.select(F.explode("regions").alias("region"), "node", "text")
    sizes = wanted.select(F.explode("regions").alias("region"), "n").groupBy("region").agg(F.count("*").alias("docs"), F.sum("n").alias("shingles"))
    large = saved(sizes.where((F.col("docs") > region_docs) | (F.col("shingles") > REGION_SHINGLES)).select("region"), f"{path}/large")
    if large.isEmpty():
        links = join_regions(members, percent, width)
    else:
        members = saved(members, f"{path}/members")
        wide = saved(with_codes(members.join(large, "region", "left_semi"), width), f"{path}/wide")
        links = join_regions(members.join(large, "region", "left_anti"), percent, width).union(divide_regions(wide, percent, region_docs, path))
    groups = connected(saved(links, f"{path}/links"), path)
    named = sets.join(groups, sets.whole == groups.node, "left").select("doc", "twin", "n", F.when(F.col("n") > 0, F.coalesce("component", "whole")).alias("group"))
    first = named.where("group is not null").groupBy("group").agg(F.min("doc").alias("component"))
    return named.join(first, "group", "left").select("doc", "twin", "n", F.coalesce("component", "doc").alias("component"), "group")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document."""
    groups = jaccard_groups(read_table(spark, tables_dir, "documents"))
    known = lambda c: F.nullif(F.col(c), F.lit(NO_ID))
    return groups.select(known("doc").alias("doc_id"), F.col("n").alias("n_shingles"), known("component").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, all columns kept: the one with the
    smallest id (of texts sharing that id, the first by a hash of the text; of
    repeated rows, one).  Documents without words are in no group and stay.
    Ids need not be unique or present: different texts never replace each other
    for sharing one."""
    groups = jaccard_groups(docs)
    first = groups.where("group is not null").groupBy("group").agg(F.min(F.struct("doc", "twin")).alias("kept")).select("kept.*")
    kept = first.union(groups.where("group is null").select("doc", "twin").distinct())
    rows = keyed(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), bits=64)
    told = rows.select("row", "doc", "twin").join(kept, ["doc", "twin"]).dropDuplicates(["doc", "twin"])
    return told.select("row.*")
