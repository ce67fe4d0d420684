"""Mixing sources to target weights, block by block.

The words of a source, its documents in a fixed random order, are cut into
blocks of equal length.  A source's target says how many block slots it gets;
every slot is drawn to one of the output shards, which makes the sources'
counts per shard multinomial while their totals stay exact.  A slot's number
maps to a block through a pseudorandom permutation of the source's block
indexes, so no block comes a second time before all came once, and joining
documents to blocks by index tells how much of each document the mix takes.

Everything is DataFrame operations; only tables of one row per source pass
through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sparklake.llm.common import folder, saved, twin_key
from sparklake.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5  # the mix's size, as a share of all words
MOST = 2  # times a source may be used
BLOCK = 64
SHARD = 4096  # slots of an output shard, about
LOT = 10_000
STEPS = 16  # of a permutation that leaves its range, until it is back


def source_targets(sized: DataFrame) -> DataFrame:
    """Per source its ``place`` in code-point order (null last),
    ``source_size`` and ``target``: shares by weight, none above ``MOST``
    times the source, the excess shared among the others."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = W.partitionBy(F.lit(0))
    sources = sources.withColumn("place", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS) + 1).cast("int")))
    full = MOST * F.col("source_size")
    # the level at which shares stop, if all sources that fill up sooner are full
    order = everything.orderBy(full / F.col("weight"), "place")
    before = F.coalesce(F.sum(full).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    level = (SHARE * F.sum("source_size").over(everything) - before) / F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return sources.select("source", "place", "source_size", F.least(full.cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _laid_out(sized: DataFrame) -> DataFrame:
    """Documents with the word at which they ``start`` within their source:
    sums within small lots, then over lots, so no task sorts a whole source."""
    lots = sized.count() // LOT + 1
    dealt = sized.withColumn("order", F.xxhash64("doc_id", "twin", "nth")).withColumn("lot", F.pmod("order", F.lit(lots)))
    sums = dealt.groupBy("place", "lot").agg(F.sum("size").alias("words"))
    sums = sums.select("place", "lot", (F.sum("words").over(W.partitionBy("place").orderBy("lot")) - F.col("words")).alias("base"))
    within = F.sum("size").over(W.partitionBy("place", "lot").orderBy("order", "doc_id", "twin", "nth").rowsBetween(W.unboundedPreceding, 0))
    return dealt.withColumn("within", within - F.col("size")).join(sums, ["place", "lot"]).withColumn("start", F.col("base") + F.col("within")).drop("order", "lot", "within", "base")


def _spread(df: DataFrame, first: Column, count: Column, name: str, chunk: int = SHARD) -> DataFrame:
    """One row per number from ``first`` on, made in many tasks."""
    steps = df.where(count > 0).withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), count - 1, F.lit(chunk).cast("long"))))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # stated, as the few rows here would be merged into one task
    steps = steps.repartition(tasks, "place", "_from").withColumn(name, F.explode(F.sequence("_from", F.least(F.col("_from") + chunk, count) - 1)))
    return steps.withColumn(name, first + F.col(name)).drop("_from")


def permuted(index: Column, size: Column, *key: Column | str) -> Column:
    """``index`` under a pseudorandom permutation of 0 to ``size`` - 1 that
    ``key`` chooses: a Feistel network on a grid of about ``size`` cells.  The
    few cells beyond ``size`` are left by going on; up to 256 that takes at most
    ``STEPS`` steps, and beyond more are practically impossible."""
    width = F.greatest(F.ceil(F.sqrt(size)), F.lit(1))
    height = F.greatest(F.ceil(size / width), F.lit(1))

    def turn(x: Column) -> Column:
        left, right = x % width, F.floor(x / width)
        for k in (0, 2):
            left = (left + F.pmod(F.xxhash64(right, F.lit(k), *key), width)) % width
            right = (right + F.pmod(F.xxhash64(left, F.lit(k + 1), *key), height)) % height
        return left + width * right

    first = turn(index)
    later = F.aggregate(F.array_repeat(F.lit(0), STEPS - 1), first, lambda x, _: F.when(x < size, x).otherwise(turn(x)))
    return F.when(first < size, first).otherwise(later)


def draw_blocks(targets: DataFrame, block: int) -> DataFrame:
    """The mix: one row per ``slot`` with its ``shard``, ``place``, ``block``
    and the ``words`` taken from the block's start."""
    size, take = F.col("source_size"), F.round("target").cast("long")
    plan = targets.where("source_size > 0").select("place", "source_size", F.floor(size / block).alias("full"), take.alias("take"))
    plan = plan.withColumn("blocks", F.ceil(size / block)).withColumn("passes", F.floor(F.col("take") / size))
    plan = plan.withColumn("rest", F.col("take") - F.col("passes") * size)
    plan = plan.withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("slots").over(W.partitionBy(F.lit(0))) / SHARD))
    plan = plan.withColumn("shards", shards)
    draws = _spread(plan.select("place", "slots", "shards"), F.lit(0), F.col("slots"), "draw")
    counts = draws.groupBy("place", F.pmod(F.xxhash64("place", "draw"), F.col("shards")).alias("shard")).agg(F.count("*").alias("count"))
    counts = counts.withColumn("first", F.sum("count").over(W.partitionBy("place").orderBy("shard")) - F.col("count"))
    # joined before the slots are spread: Spark takes them for as few as the rows they come from, and would broadcast them
    slots = _spread(counts.join(plan.drop("slots", "shards"), "place"), F.col("first"), F.col("count"), "slot")
    index, full = F.col("slot") % F.col("blocks"), F.col("full")
    chosen = F.when(index < full, permuted(index, full, "place")).otherwise(full)
    last = F.col("slot") >= F.col("passes") * F.col("blocks")
    words = F.when(last, F.least(F.lit(block), F.col("rest") - index * block)).otherwise(F.lit(block))
    return slots.select("slot", "shard", "place", chosen.alias("block"), words.cast("long").alias("words"))


def _overlaps(laid: DataFrame, slots: DataFrame, block: int) -> DataFrame:
    """Documents joined by block index with what the mix takes of the block:
    ``used`` from its start once more than ``whole`` times all of it, each
    time for the next of ``shards``.  Blocks grow with the corpus, so they are
    never broadcast."""
    taken = slots.groupBy("place", "block").agg(
        F.sum((F.col("words") == block).cast("long")).alias("whole"), F.max(F.when(F.col("words") < block, F.col("words"))).alias("used"),
        F.sort_array(F.collect_list(F.struct("slot", "shard")))["shard"].alias("shards"))
    end = F.col("start") + F.col("size")
    cut = laid.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))))
    cut = cut.withColumn("low", F.greatest("start", F.col("block") * block)).withColumn("high", F.least(end, (F.col("block") + 1) * block))
    return cut.join(taken.hint("merge"), ["place", "block"], "left").fillna(0, ["whole", "used"]).withColumn(
        "part", F.greatest(F.lit(0), F.least("high", F.col("block") * block + F.col("used")) - F.col("low")))


def _sized(docs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    sized = docs.select("doc_id", "source", twin_key().alias("twin"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = saved(sized.withColumn("nth", F.row_number().over(W.partitionBy("doc_id", "twin").orderBy("source"))), f"{path}/sized")
    targets = saved(source_targets(sized), f"{path}/targets")
    placed = sized.join(targets.select("source", "place"), sized.source.eqNullSafe(targets.source)).drop(targets.source)
    return saved(_laid_out(placed), f"{path}/laid"), targets


def mixture_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its ``size`` in words, its source's size and target, and
    the words of it that the mix takes, repeats counted.  A null text has no
    words; each repeated row is a document of its own."""
    laid, targets = _sized(read_table(spark, tables_dir, "documents"), folder(spark, "mixing"))
    used = _overlaps(laid, draw_blocks(targets, BLOCK), BLOCK)
    taken = used.groupBy("place", "start", "size", "doc_id").agg(F.sum(F.col("whole") * (F.col("high") - F.col("low")) + F.col("part")).alias("taken"))
    rows = taken.select("place", "doc_id", "size", "taken").union(laid.where("size = 0").select("place", "doc_id", "size", F.lit(0).cast("long")))
    return rows.join(targets, "place").select("doc_id", "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame, block: int, shard: str | None = None) -> DataFrame:
    """The mix as documents with all their columns: a document appears once
    for each time the mix takes words of it, with those words.  Taken whole,
    its text is unchanged; otherwise the words are joined by one space.
    Documents without words are in no block and stay out of the mix.

    ``shard`` names a further column with the output shard, to partition the
    written mix by: every shard holds the sources in about their target
    proportions.  A document stays in one piece, in the shard that drew one of
    its words, picked at random so that no shard is favoured."""
    laid, targets = _sized(docs, folder(docs.sparkSession, "mixing"))
    ranges = F.struct((F.col("low") - F.col("start")).alias("low"), (F.col("high") - F.col("low")).alias("all"), "whole", "part", *(["shards"] if shard else []))
    used = _overlaps(laid, draw_blocks(targets, block), block).where("whole > 0 or part > 0")
    used = used.groupBy(F.col("doc_id").alias("_doc"), F.col("twin").alias("_twin"), F.col("nth").alias("_nth"), F.col("size").alias("_size")).agg(F.sort_array(F.collect_list(ranges)).alias("_ranges"))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("_d"), twin_key().alias("_t"), F.col("source").alias("_s"))
    packed = packed.withColumn("_n", F.row_number().over(W.partitionBy("_d", "_t").orderBy("_s")))
    told = packed.join(used, F.col("_d").eqNullSafe(F.col("_doc")) & (F.col("_t") == F.col("_twin")) & (F.col("_n") == F.col("_nth")))
    told = told.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(MOST))))

    def length(r: Column) -> Column:
        return F.when(r["whole"] >= F.col("_copy"), r["all"]).when(r["whole"] + 1 == F.col("_copy"), r["part"]).otherwise(0).cast("int")

    told = told.withColumn("_taken", F.aggregate("_ranges", F.lit(0).cast("long"), lambda n, r: n + length(r))).where("_taken > 0")
    words = F.regexp_extract_all(F.col("row.text"), F.lit(f"({WORD})"), F.lit(1))
    cut = F.array_join(F.flatten(F.transform("_ranges", lambda r: F.slice(F.col("_words"), r["low"].cast("int") + 1, length(r)))), " ")
    told = told.withColumn("_words", F.when(F.col("_taken") < F.col("_size"), words))
    text = F.when(F.col("_taken") < F.col("_size"), cut).otherwise(F.col("row.text"))
    columns = [text.alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    if shard:
        told = told.withColumn("_pick", F.pmod(F.xxhash64("_d", "_t", "_n", "_copy"), F.col("_taken")))
        none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("shard"))

        def reach(at: Column, r: Column) -> Column:
            here = (length(r) > 0) & (at["n"] <= F.col("_pick"))
            return F.struct((at["n"] + length(r)).alias("n"), F.when(here, F.get(r["shards"], F.col("_copy") - 1)).otherwise(at["shard"]).alias("shard"))

        columns.append(F.aggregate("_ranges", none, reach)["shard"].alias(shard))
    return told.select(columns)
