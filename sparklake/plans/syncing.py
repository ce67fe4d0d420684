"""Copy manifests that bring the mirror up to date, each small enough for one
run of the copier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.operators.balance import LOT, running_total
from sparklake.plans import listing
from sparklake.sources.tables import read_table, workspace

TIME_LIMIT_MS = 900_000
START_MS = 200  # every object
BYTES_PER_MS = 30_000


def outdated(objects: DataFrame, targets: DataFrame) -> DataFrame:
    """Listed objects without a copy in the mirror, with one of another size or
    with one older than their last update."""
    key = listing.mirror_key(F.col("bucket"), F.col("object_key"))
    held = listing.mirror_targets(targets).select(F.col("object_key").alias("mirror_key"), F.col("size").alias("held_size"), "last_modified")
    told = objects.withColumn("mirror_key", key).join(held, "mirror_key", "left")
    return told.where(F.col("last_modified").isNull() | (F.col("size") != F.col("held_size")) | (F.col("updated_at") > F.col("last_modified"))).select(
        *objects.columns, "mirror_key").distinct()


def numbered(requests: DataFrame, cost: str, limit: int, lot: int = LOT) -> DataFrame:
    """Add ``manifest_no`` so that the ``cost`` of equal numbers adds up to at
    most ``limit``; no row costs more.

    Costs are laid end to end on a line that is cut every ``limit``.  What lies
    between two cuts is one manifest and what lies across a cut another, so at
    most about twice as many as needed arise.
    """
    placed = running_total(requests, cost, "object_id", requests.count() // lot + 1)
    first, last = (F.floor(c / limit) for c in (F.col("end") - F.col(cost), F.col("end") - 1))
    return placed.withColumn("manifest_no", (first + last).cast("bigint")).drop("end")


def literal(uri: Column) -> Column:
    """URIs in manifests are templates, where a brace is written twice."""
    return F.regexp_replace(uri, r"([{}])", "$1$1")


def sync_manifests(objects: DataFrame, targets: DataFrame, limit: int = TIME_LIMIT_MS, lot: int = LOT) -> DataFrame:
    """One row per outdated object with the manifest that copies it.

    ``manifest_no`` is null for objects that no manifest can copy: their copy
    takes longer than ``limit`` milliseconds, or their key would be read
    differently from a URI (it starts with a slash or holds ``?`` or ``#``).
    """
    key = F.col("object_key")
    cost = (F.lit(START_MS) + F.expr(f"size div {BYTES_PER_MS}")).cast("bigint")
    requests = outdated(objects, targets).select(
        "object_id", literal(F.concat(F.lit("gs://"), "bucket", F.lit("/"), key)).alias("source_uri"),
        literal(F.concat(F.lit(f"s3://{listing.MIRROR_BUCKET}/"), "mirror_key")).alias("target_uri"), cost.alias("estimated_ms"),
        ((cost <= limit) & ~key.rlike(r"^/|[?#]")).alias("_fits"))
    columns = ["object_id", "manifest_no", "source_uri", "target_uri", "estimated_ms"]
    rest = requests.where(~F.col("_fits")).withColumn("manifest_no", F.lit(None).cast("bigint"))
    return numbered(requests.where("_fits"), "estimated_ms", limit, lot).select(columns).union(rest.select(columns))


def payloads(plan: DataFrame) -> DataFrame:
    """``manifest_id`` and the JSON ``payload`` of every manifest of a plan.  The
    time limit bounds the objects of one."""
    items = F.sort_array(F.collect_list(F.struct("object_id", "source_uri", "target_uri")))
    objects = F.transform(items, lambda i: F.struct(i["source_uri"].alias("source_uri"), i["target_uri"].alias("target_uri")))
    return plan.where("manifest_no is not null").groupBy(F.col("manifest_no").alias("manifest_id")).agg(F.to_json(F.struct(objects.alias("objects"))).alias("payload"))


def build_sync_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the manifests that refresh the mirror and return what each copies."""
    folder = workspace(spark, "sync_manifests")
    objects = listing.sources(spark, tables_dir, "bucket", "object_key", "size", "updated_at")
    sync_manifests(objects, read_table(spark, tables_dir, "target_objects")).write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan")
    payloads(plan).write.parquet(f"{folder}/manifests")
    return plan


# The objects and their URIs; which of them share a manifest is open.
OUTDATED_OBJECTS_SQL = """
WITH s AS (
  SELECT DISTINCT object_id, bucket, object_key, size, updated_at,
         'mirror/' || bucket || '/' || regexp_replace(object_key, '^/+', '') AS mirror_key
  FROM source_objects
), t AS (
  SELECT * FROM target_objects WHERE bucket = 'dlh-hub-mirror'
), due AS (
  SELECT DISTINCT s.* FROM s LEFT JOIN t ON t.object_key = s.mirror_key
  WHERE t.object_key IS NULL OR t.size <> s.size OR s.updated_at > t.last_modified
)
SELECT object_id, 200 + size // 30000 > 900000 OR regexp_matches(object_key, '^/|[?#]') AS left_out,
       replace(replace('gs://' || bucket || '/' || object_key, '{', '{{'), '}', '}}') AS source_uri,
       replace(replace('s3://dlh-hub-mirror/' || mirror_key, '{', '{{'), '}', '}}') AS target_uri,
       200 + size // 30000 AS estimated_ms
FROM due
"""
