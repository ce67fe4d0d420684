"""Where the mirror has drifted from its source, folder by folder.

Most folders of two large listings agree.  Each folder is first reduced to one
sum over hashes of its entries; only the folders whose sums differ are compared
object by object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.plans import listing
from sparklake.sources.tables import read_table, workspace


def folder_of(key: Column) -> Column:
    """The part of an object key up to its last slash; empty if it has none."""
    return F.regexp_extract(key, r"(?s)^.*/", 0)


def folder_id(key: Column) -> Column:
    return F.xxhash64(folder_of(key))


def differing_folders(left: DataFrame, right: DataFrame) -> DataFrame:
    """The :func:`folder_id` of every folder that holds other entries in
    ``left`` than in ``right``.  Both have the same columns, ``key`` first.

    Repeated rows count once.  What is shuffled is two numbers per entry, and a
    folder's entries are added up by many tasks, however many it has."""
    # the hash skips nulls, so where they are is hashed as well
    entry = F.xxhash64(*left.columns, *[F.col(c).isNull() for c in left.columns])

    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(folder_id(F.col("key")).alias("folder"), entry.alias("entry"), F.lit(sign).alias("sign"))

    entries = signed(left, 1).union(signed(right, -1)).distinct()
    total = F.sum(F.col("entry").cast("decimal(20,0)") * F.col("sign"))
    return entries.groupBy("folder").agg(F.sum("sign").alias("more"), total.alias("total")).where("more <> 0 OR total <> 0").select("folder")


def mirror_differences(objects: DataFrame, targets: DataFrame, state: str) -> DataFrame:
    """The rows of :func:`sparklake.plans.listing.listing_audit`, of which only
    folders that differ take part in the join.  The list of those folders is
    written to ``state`` first, so Spark knows its size when it plans the join
    and sends it to all tasks only if it is small."""
    source_key, held_key = listing.mirror_key(F.col("bucket"), F.col("object_key")), F.col("object_key")
    copies = listing.mirror_targets(targets).where(held_key.startswith("mirror/"))
    differing_folders(objects.select(source_key.alias("key"), "size"), copies.select(held_key.alias("key"), "size")).write.parquet(f"{state}/folders")
    folders = objects.sparkSession.read.parquet(f"{state}/folders")
    return listing.listing_audit(
        objects.join(folders, folder_id(source_key) == F.col("folder"), "left_semi").distinct(),
        copies.join(folders, folder_id(held_key) == F.col("folder"), "left_semi"))


def by_folder(differences: DataFrame) -> DataFrame:
    """Differences and bytes to copy of every folder with all folders below it,
    from the whole mirror (depth 0) downwards."""
    counts = {name: F.count_if(F.col("category") == category) for name, category in (
        ("not_copied", "not_copied"), ("size_mismatches", "size_mismatch"), ("orphans", "orphan"))}
    due = F.when(F.col("category") != "orphan", F.col("source_size")).otherwise(0)
    folders = differences.groupBy(folder_of(F.col("mirror_key")).alias("folder")).agg(
        *[n.alias(name) for name, n in counts.items()], F.sum(due).alias("bytes_to_copy"))
    names = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names) - 1), lambda d: F.struct(
        d.alias("depth"), F.concat(F.array_join(F.slice(names, 1, d), "/"), F.when(d > 0, "/").otherwise("")).alias("folder")))
    sums = [*counts, "bytes_to_copy"]
    return folders.select(F.explode(above).alias("at"), *sums).groupBy("at.folder", "at.depth").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in sums])


def mirror_drift_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each folder of the mirror is from its source, to see where a
    sync is due without reading a line per object."""
    objects = read_table(spark, tables_dir, "source_objects").select("object_id", "bucket", "object_key", "size")
    state = workspace(spark, "mirror_drift_by_folder")
    return by_folder(mirror_differences(objects, read_table(spark, tables_dir, "target_objects"), state))


MIRROR_DRIFT_BY_FOLDER_SQL = f"""
WITH d AS ({listing.MIRROR_LISTING_AUDIT_SQL}), parts AS (
  SELECT *, string_split(regexp_extract(mirror_key, '^.*/', 0, 's'), '/') AS names FROM d
), above AS (
  SELECT *, unnest(range(len(names))) AS depth FROM parts
)
SELECT array_to_string(names[1:depth], '/') || CASE WHEN depth > 0 THEN '/' ELSE '' END AS folder,
       CAST(depth AS INTEGER) AS depth,
       count(*) FILTER (category = 'not_copied') AS not_copied,
       count(*) FILTER (category = 'size_mismatch') AS size_mismatches,
       count(*) FILTER (category = 'orphan') AS orphans,
       CAST(sum(CASE WHEN category <> 'orphan' THEN source_size ELSE 0 END) AS BIGINT) AS bytes_to_copy
FROM above GROUP BY ALL
"""
