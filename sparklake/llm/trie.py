"""The prefix trie of conversations, with totals over every subtree.

Conversations that begin with the same turns share the nodes of these turns, so
a trainer that walks the trie computes each shared prefix once.  A node is
identified by a digest of its whole prefix, which conversations compute on
their own; equal prefixes meet where the digests are grouped.

Totals over subtrees come from a centroid decomposition of the forest of parent
edges.  The centroid of a component is the deepest node that still has half of
the component's turns below it.  Taking it out leaves parts of at most half the
size; the totals of the parts below it are added to the nodes from the centroid
up to the component's top, and the parts go on alike.  Each pair of ancestor and
descendant is thus added once, after few rounds, however long a conversation
is.  Components too large for one task are split as Spark jobs first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sparklake.llm.common import folder, ranked, saved, whole_groups

BLOCK = 4096  # turns of a conversation that one task adds up
PIECE = 500_000  # nodes of a component that one task takes
CHUNK = 8192  # ids that are joined to one text before they are hashed


def placed_turns(turns: DataFrame, path: str, keep: tuple[Column, ...] | None = None) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``n_turns`` and the columns ``keep``
    (by default ``role`` and ``text``) of every turn.

    Turns are in the order of ``turn``, null first; equal ones by role and text.
    A null role or text is empty; repeated rows are repeated turns; rows without
    ``conv_id`` take no part.
    """
    filled = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = ranked(filled, path, ["conv_id", F.asc_nulls_first("turn")], ("role", "text"), ("conv_id", *(keep or ("role", "text"))))
    first = order.groupBy("conv_id").agg(F.min("rank").alias("first"), F.count("*").alias("n_turns"))
    return order.join(first, "conv_id").withColumn("position", F.col("rank") - F.col("first") + 1).drop("rank", "first")


def _digest(depth: Column, *sums: Column) -> Column:
    return F.md5(F.concat_ws(":", depth.cast("long").cast("string"), *[s.cast("string") for s in sums]).cast("binary"))


def prefixes(placed: DataFrame, path: str) -> DataFrame:
    """``node`` and ``parent`` of every turn: digests of the prefixes that end
    with it and before it.

    A prefix is the sum of the digests of its turns and their positions, so a
    long conversation is added up block by block.
    """
    own = F.md5(F.concat_ws(":", "code", "position").cast("binary"))
    lane = lambda k: F.conv(F.substring(own, 1 + 15 * k, 15), 16, 10).cast("decimal(20,0)")
    rows = placed.withColumn("block", F.floor((F.col("position") - 1) / BLOCK)).withColumn("x", lane(0)).withColumn("y", lane(1))
    rows = saved(rows, path)
    so_far = W.partitionBy("conv_id", "block").orderBy("position").rowsBetween(W.unboundedPreceding, 0)
    earlier = W.partitionBy("conv_id").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = rows.where(F.col("n_turns") > BLOCK).groupBy("conv_id", "block").agg(F.sum("x").alias("x"), F.sum("y").alias("y"))
    blocks = blocks.select("conv_id", "block", F.sum("x").over(earlier).alias("before_x"), F.sum("y").over(earlier).alias("before_y"))
    none = F.lit(0).cast("decimal(38,0)")
    total = lambda c: F.col(f"sum_{c}") + F.coalesce(f"before_{c}", none)
    summed = rows.withColumn("sum_x", F.sum("x").over(so_far)).withColumn("sum_y", F.sum("y").over(so_far)).join(blocks, ["conv_id", "block"], "left")
    return summed.select(
        "conv_id", "position", "n_turns", "n_chars", _digest(F.col("position"), total("x"), total("y")).alias("node"),
        _digest(F.col("position") - 1, total("x") - F.col("x"), total("y") - F.col("y")).alias("parent"))


def tops(up: np.ndarray) -> np.ndarray:
    """The top of every node's component, by doubling the steps upwards."""
    at = np.where(up < 0, np.arange(len(up)), up)
    while True:
        after = at[at]
        if np.array_equal(after, at):
            return at
        at = after


def centroid_sums(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one row per node) over every node's subtree.

    ``parent`` holds indexes, -1 above a top.  ``weight`` is a node's share of
    the work below it, itself included, and falls from parent to child.  All
    components go on together, one centroid each a round.
    """
    sums, name = values.copy(), np.arange(len(parent))
    up, weight = parent.copy(), weight.copy()
    top = tops(up)
    while len(name):
        heavy = np.flatnonzero(2 * weight >= weight[top])  # from each top down to its centroid
        inner = np.zeros(len(name), bool)
        inner[up[heavy][up[heavy] >= 0]] = True
        center = heavy[~inner[heavy]]
        of = np.empty(len(name), np.int64)
        of[top[center]] = center
        taken = np.zeros(len(name), bool)
        taken[center] = True
        below = np.flatnonzero((up >= 0) & taken[up])
        above = heavy[~taken[heavy]]
        cut = up[below]
        up[below] = up[center] = -1
        after = tops(up)
        part = np.zeros_like(values)
        np.add.at(part, after, values)
        gain = np.zeros_like(values)
        np.add.at(gain, cut, part[below])
        sums[name[center]] += gain[center]
        sums[name[above]] += (gain + values)[of[top[above]]]
        weight[above] -= weight[of[top[above]]]
        left = np.flatnonzero(~taken)
        place = np.cumsum(~taken) - 1
        name, weight, values = name[left], weight[left], values[left]
        up, top = np.where(up[left] < 0, -1, place[up[left]]), place[after[left]]
    return sums


def split_components(state: DataFrame, rows: DataFrame, names: list[str], most: int, path: str) -> DataFrame:
    """Take centroids out of components with over ``most`` nodes until none is
    left.  ``state`` has a node's ``component``, null once it was a centroid."""
    step = 0
    while True:
        sizes = state.where("component is not null").groupBy("component").agg(F.count("*").alias("nodes"), F.max("weight").alias("total"))
        large = saved(sizes.where(F.col("nodes") > most).select("component", "total"), f"{path}/large{step}")
        if large.isEmpty():
            return state
        step += 1
        parts = state.join(large, "component")
        heavy = 2 * F.col("weight") >= F.col("total")
        center = F.min_by(F.struct("node", "conv_id", "depth", "weight", *names), "weight").alias("center")
        parts = saved(parts.join(parts.where(heavy).groupBy("component").agg(center), "component"), f"{path}/centers{step}")
        # the way from the centroid down to a node leads through the node's own conversation
        way = rows.select(F.col("conv_id").alias("_conv"), F.col("position").alias("_depth"), F.col("node").alias("_child"), F.col("parent").alias("_parent"))
        told = parts.join(way, (F.col("conv_id") == F.col("_conv")) & (F.col("center.depth") + 1 == F.col("_depth")), "left")
        below = F.coalesce((F.col("depth") > F.col("center.depth")) & (F.col("_parent") == F.col("center.node")), F.lit(False))
        told = saved(told.withColumn("child", F.when(below, F.col("_child"))).drop("_conv", "_depth", "_child", "_parent"), f"{path}/told{step}")
        gains = told.where("child is not null").groupBy("component").agg(*[F.sum(c).alias(f"gain_{c}") for c in names])
        told = told.join(gains, "component", "left")
        is_center = F.col("node") == F.col("center.node")
        on_way = heavy & F.col("child").isNull()
        gain = lambda c: F.coalesce(f"gain_{c}", F.lit(0)) + F.when(is_center, 0).otherwise(F.col(f"center.{c}"))
        after = told.select(
            "node", "parent", "conv_id", "depth", *names, *[(F.col(f"sum_{c}") + F.when(on_way, gain(c)).otherwise(0)).alias(f"sum_{c}") for c in names],
            (F.col("weight") - F.when(on_way & ~is_center, F.col("center.weight")).otherwise(0)).alias("weight"),
            F.when(~is_center, F.coalesce("child", "component")).alias("component"))
        rest = state.join(large, "component", "left_anti").select(after.columns)
        state = saved(rest.union(after), f"{path}/state{step}")


def subtree_sums(nodes: DataFrame, rows: DataFrame, names: list[str], path: str, most: int = PIECE) -> DataFrame:
    """``node`` and, as ``sum_<name>``, the sums of the columns ``names`` over
    its subtree.  ``nodes`` form one tree; ``rows`` are the turns they come from."""
    top = nodes.where("depth = 0").select(F.col("node").alias("component"))
    state = nodes.select("node", "parent", "conv_id", "depth", *names, *[F.col(c).alias(f"sum_{c}") for c in names], "weight").join(F.broadcast(top))
    state = split_components(saved(state, f"{path}/state0"), rows, names, most, path)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "piece"):
            parent = pc.fill_null(pc.index_in(table.column("parent"), value_set=table.column("node").combine_chunks()), -1).to_numpy().astype(np.int64)
            column = lambda c: table.column(c).to_numpy()
            values = np.stack([column(c) for c in names], axis=1)
            sums = centroid_sums(parent, column("weight"), values) - values
            yield from pa.table({"node": table.column("node")} | {f"sum_{c}": column(f"sum_{c}") + sums[:, k] for k, c in enumerate(names)}).to_batches()

    out = "node string, " + ", ".join(f"sum_{c} long" for c in names)
    pieces = state.where("component is not null").select(F.xxhash64("component").alias("piece"), "node", "parent", "weight", *names, *[f"sum_{c}" for c in names])
    small = pieces.repartition("piece").sortWithinPartitions("piece").mapInArrow(add, out)
    return small.union(state.where("component is null").select(small.columns))


def end_digests(ends: DataFrame, path: str) -> DataFrame:
    """Per ``node`` the SHA-256 of the ids of the conversations that end there,
    ascending and joined by commas.  Ids are sorted and joined in chunks by many
    tasks; only the hash itself, which has to go in order, is one task's."""
    rows = ranked(ends, path, ["node", "conv_id"])
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    chunks = rows.groupBy("node", F.floor(F.col("rank") / CHUNK).alias("chunk")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            nodes, digests = [], []
            for node, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == last:
                    state.update(b"," + text.encode())
                    continue
                if last is not None:
                    nodes.append(last)
                    digests.append(state.hexdigest())
                last, state = node, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.string()), "ends_sha256": pa.array(digests, pa.string())})
        if last is not None:
            yield pa.RecordBatch.from_pydict({"node": [last], "ends_sha256": [state.hexdigest()]})

    return chunks.repartition("node").sortWithinPartitions("node", "chunk").mapInArrow(digest, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = PIECE) -> DataFrame:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``; see
    :func:`placed_turns`), one row per node.

    ``node`` and ``parent`` identify nodes; ``conv_id`` is the smallest
    conversation through the node, whose turn number ``depth`` is the node's own
    (the root has depth 0 and no turn), and ``parent_conv_id`` the parent's.
    ``n_convs`` conversations pass or end here, ``n_children`` nodes follow,
    ``n_leaves`` nodes of the subtree have no children.  ``saved_tokens`` is the
    number of characters in the subtree that need no second pass, as
    conversations share them.  ``ends_sha256`` is a digest of the conversations
    that end here.

    ``conversations`` may name more ids (``conv_id``), of conversations without
    any turn, which end at the root.  Without conversations there are no nodes.
    """
    path = folder(turns.sparkSession, "trie")
    code = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")).alias("code")
    rows = saved(prefixes(placed_turns(turns, f"{path}/order", (code, F.length("text").alias("n_chars"))), f"{path}/placed"), f"{path}/rows")
    convs = rows.where("position = n_turns").select("conv_id", "n_turns", "node")
    root = _digest(F.lit(0), F.lit(0), F.lit(0))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        convs = convs.union(named.join(convs, "conv_id", "left_anti").select("conv_id", F.lit(0).cast("long"), root))
    convs = saved(convs, f"{path}/convs")

    count = lambda depth: [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_turns").alias("longest"), F.sum(F.col("n_turns") - depth + 1).alias("weight")]
    inner = rows.groupBy("node", "parent", F.col("position").alias("depth"), "n_chars").agg(*count(F.col("position")))
    start = convs.agg(*count(F.lit(0))).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).alias("n_chars"), "conv_id", "n_convs", "longest", "weight")
    nodes = inner.union(start).withColumn("leaf", (F.col("longest") == F.col("depth")).cast("long"))
    nodes = saved(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("n_chars")).drop("longest", "n_chars"), f"{path}/nodes")

    sums = subtree_sums(nodes, rows, ["leaf", "saved"], path, most)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    own = nodes.join(children, "node", "left").join(sums, "node").join(end_digests(convs.select("node", "conv_id"), f"{path}/ends"), "node", "left")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return own.join(above, "parent", "left").select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), F.col("sum_leaf").alias("n_leaves"),
        F.col("sum_saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
