"""Audits of the source store's listing, the mirror's listing and the
captured object bytes.

The source listing is delivered at least once (repeats of an ``object_id``
are identical), so jobs keep one row per object first.  Copies sit in the
mirror bucket at ``mirror/<source bucket>/<source key>`` with the key's
leading slashes removed; joins between the listings use that derived key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklake.functions.times import ntz
from sparklake.sources.tables import distinct_rows, read_table

MIRROR_BUCKET = "dlh-hub-mirror"


def mirror_key(bucket: Column, object_key: Column) -> Column:
    """Where the mirror keeps the copy of ``bucket``/``object_key``."""
    return F.concat(F.lit("mirror/"), bucket, F.lit("/"), F.regexp_replace(object_key, r"^/+", ""))


def sources(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The source listing, one row per object, with the columns a job uses."""
    return distinct_rows(read_table(spark, tables_dir, "source_objects"), "object_id", *columns)


# --------------------------------------------------------------------------
# Storage by bucket and class, with subtotals
# --------------------------------------------------------------------------

def storage_by_class(objects: DataFrame) -> DataFrame:
    return objects.rollup("bucket", "storage_class").agg(
        F.count("object_id").alias("objects"),
        F.sum("size").cast("bigint").alias("bytes"),
    )


def storage_by_bucket_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage_by_class(sources(spark, tables_dir, "bucket", "storage_class", "size"))


STORAGE_BY_BUCKET_CLASS_SQL = """
WITH s AS (SELECT DISTINCT * FROM source_objects)
SELECT bucket, storage_class, CAST(count(DISTINCT object_id) AS BIGINT) AS objects,
       CAST(sum(size) AS BIGINT) AS bytes
FROM s GROUP BY ROLLUP (bucket, storage_class)
"""


# --------------------------------------------------------------------------
# Largest objects per bucket
# --------------------------------------------------------------------------

def largest_per_bucket(objects: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest objects of each bucket.  A ``row_number() <= k``
    filter lets Spark insert a per-partition group limit before the shuffle,
    so a bucket holding many objects ships only k rows per partition."""
    w = Window.partitionBy("bucket").orderBy(F.col("size").desc(), F.col("object_key").asc(), F.col("object_id").asc())
    return (
        objects.select("bucket", "object_id", "object_key", "size", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("bucket", F.col("rank").cast("int").alias("rank"), "object_id", "object_key", "size")
    )


def largest_objects_per_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_per_bucket(sources(spark, tables_dir, "bucket", "object_key", "size"))


LARGEST_OBJECTS_PER_BUCKET_SQL = """
WITH s AS (SELECT DISTINCT * FROM source_objects), r AS (
  SELECT bucket, CAST(row_number() OVER (PARTITION BY bucket ORDER BY size DESC, object_key, object_id) AS INTEGER) AS rank,
         object_id, object_key, size
  FROM s
)
SELECT * FROM r WHERE rank <= 5
"""


# --------------------------------------------------------------------------
# Approximate distinct keys per bucket
# --------------------------------------------------------------------------

def distinct_keys(objects: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct object keys per bucket from a mergeable HLL
    sketch; repeated listing rows count once without a de-duplication
    shuffle, and small buckets stay exact."""
    return objects.groupBy("bucket").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("object_key", lg_config_k)).alias("approx_keys")
    )


def distinct_keys_per_bucket_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_keys(read_table(spark, tables_dir, "source_objects"))


# --------------------------------------------------------------------------
# Key hygiene
# --------------------------------------------------------------------------

def key_flags(objects: DataFrame) -> DataFrame:
    """Flag keys that file readers skip (hidden names, folder placeholders) or
    that break URI handling (double slashes, spaces, non-ASCII, very long)."""
    key = F.col("object_key")
    flags = {
        "hidden_name": key.rlike(r"(^|/)[_.][^/]*/*$"),
        "double_slash": key.contains("//"),
        "has_space": key.contains(" "),
        "non_ascii": key.rlike(r"[^\x00-\x7F]"),
        "placeholder": key.endswith("/"),
        "long_key": F.octet_length(key) > 512,
    }
    out = objects.select("object_id", "bucket", "object_key", *[v.alias(k) for k, v in flags.items()])
    any_flag = F.lit(False)
    for k in flags:
        any_flag = any_flag | F.col(k)
    return out.where(any_flag)


def key_hygiene_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_flags(sources(spark, tables_dir, "bucket", "object_key"))


KEY_HYGIENE_AUDIT_SQL = """
WITH s AS (SELECT DISTINCT object_id, bucket, object_key FROM source_objects), f AS (
  SELECT object_id, bucket, object_key,
         regexp_matches(object_key, '(^|/)[_.][^/]*/*$') AS hidden_name,
         contains(object_key, '//') AS double_slash,
         contains(object_key, ' ') AS has_space,
         regexp_matches(object_key, '[^\\x00-\\x7F]') AS non_ascii,
         ends_with(object_key, '/') AS placeholder,
         octet_length(encode(object_key)) > 512 AS long_key
  FROM s
)
SELECT * FROM f
WHERE hidden_name OR double_slash OR has_space OR non_ascii OR placeholder OR long_key
"""


# --------------------------------------------------------------------------
# Captured bytes against the listing
# --------------------------------------------------------------------------

def bytes_check(objects: DataFrame, blobs: DataFrame, max_captured: int = 200000) -> DataFrame:
    """Listed small objects without captured bytes, and captured bytes whose
    length differs from the listed size.  Only the blob length crosses the
    shuffle, never the bytes."""
    listed = objects.where(F.col("size") <= max_captured).select("object_id", F.col("size").alias("listed_size"))
    captured = blobs.select("object_id", F.octet_length("content").cast("bigint").alias("blob_size"))
    joined = listed.join(captured, "object_id", "left")
    problem = F.when(F.col("blob_size").isNull(), "missing_bytes").when(
        F.col("blob_size") != F.col("listed_size"), "size_drift"
    )
    return joined.select("object_id", "listed_size", "blob_size", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def listing_bytes_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bytes_check(sources(spark, tables_dir, "size"), read_table(spark, tables_dir, "object_blobs"))


LISTING_BYTES_CHECK_SQL = """
WITH s AS (SELECT DISTINCT object_id, size FROM source_objects WHERE size <= 200000),
b AS (SELECT object_id, CAST(octet_length(content) AS BIGINT) AS blob_size FROM object_blobs),
j AS (
  SELECT s.object_id, s.size AS listed_size, b.blob_size,
         CASE WHEN b.blob_size IS NULL THEN 'missing_bytes'
              WHEN b.blob_size <> s.size THEN 'size_drift' END AS problem
  FROM s LEFT JOIN b ON s.object_id = b.object_id
)
SELECT * FROM j WHERE problem IS NOT NULL
"""


# --------------------------------------------------------------------------
# Stale mirror copies
# --------------------------------------------------------------------------

def mirror_targets(targets: DataFrame) -> DataFrame:
    return targets.where(F.col("bucket") == MIRROR_BUCKET)


def stale_copies(objects: DataFrame, targets: DataFrame) -> DataFrame:
    src = objects.select("object_id", "updated_at", mirror_key(F.col("bucket"), F.col("object_key")).alias("mirror_key"))
    tgt = mirror_targets(targets).select(F.col("object_key").alias("mirror_key"), "last_modified")
    lag = F.timestamp_diff("SECOND", F.col("last_modified"), F.col("updated_at"))
    return (
        src.join(tgt, "mirror_key")
        .where(F.col("updated_at") > F.col("last_modified"))
        .select("object_id", "mirror_key", "updated_at", "last_modified", lag.cast("bigint").alias("lag_seconds"))
    )


def stale_mirror_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_copies(sources(spark, tables_dir, "bucket", "object_key", "updated_at"), read_table(spark, tables_dir, "target_objects"))


STALE_MIRROR_OBJECTS_SQL = """
WITH s AS (
  SELECT DISTINCT object_id, updated_at,
         'mirror/' || bucket || '/' || regexp_replace(object_key, '^/+', '') AS mirror_key
  FROM source_objects
)
SELECT s.object_id, s.mirror_key, s.updated_at, t.last_modified,
       CAST(trunc((epoch_us(s.updated_at) - epoch_us(t.last_modified)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM s JOIN target_objects t ON t.bucket = 'dlh-hub-mirror' AND t.object_key = s.mirror_key
WHERE s.updated_at > t.last_modified
"""


# --------------------------------------------------------------------------
# Source listing against mirror listing
# --------------------------------------------------------------------------

def listing_audit(objects: DataFrame, targets: DataFrame) -> DataFrame:
    """Full outer join of the two listings on the mirror key: sources never
    copied, copies whose size differs, and mirror objects without a source."""
    src = objects.select(
        mirror_key(F.col("bucket"), F.col("object_key")).alias("mirror_key"), "object_id", F.col("size").alias("source_size")
    )
    tgt = (
        mirror_targets(targets)
        .where(F.col("object_key").startswith("mirror/"))
        .select(F.col("object_key").alias("mirror_key"), F.col("size").alias("target_size"))
    )
    j = src.join(tgt, "mirror_key", "full_outer")
    category = (
        F.when(F.col("target_size").isNull() & F.col("object_id").isNotNull(), "not_copied")
        .when(F.col("object_id").isNull(), "orphan")
        .when(~F.col("source_size").eqNullSafe(F.col("target_size")), "size_mismatch")
    )
    return j.select("mirror_key", "object_id", category.alias("category"), "source_size", "target_size").where(
        F.col("category").isNotNull()
    )


def mirror_listing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_audit(sources(spark, tables_dir, "bucket", "object_key", "size"), read_table(spark, tables_dir, "target_objects"))


MIRROR_LISTING_AUDIT_SQL = """
WITH s AS (
  SELECT DISTINCT object_id, size AS source_size,
         'mirror/' || bucket || '/' || regexp_replace(object_key, '^/+', '') AS mirror_key
  FROM source_objects
), t AS (
  SELECT object_key AS mirror_key, size AS target_size FROM target_objects
  WHERE bucket = 'dlh-hub-mirror' AND starts_with(object_key, 'mirror/')
), j AS (
  SELECT coalesce(s.mirror_key, t.mirror_key) AS mirror_key, s.object_id,
         CASE WHEN t.mirror_key IS NULL THEN 'not_copied'
              WHEN s.mirror_key IS NULL THEN 'orphan'
              WHEN s.source_size IS DISTINCT FROM t.target_size THEN 'size_mismatch' END AS category,
         s.source_size, t.target_size
  FROM s FULL OUTER JOIN t ON s.mirror_key = t.mirror_key
)
SELECT * FROM j WHERE category IS NOT NULL
"""


# --------------------------------------------------------------------------
# Encryption settings of mirror objects
# --------------------------------------------------------------------------

def encryption_audit(targets: DataFrame) -> DataFrame:
    mode, key = F.col("sse_mode"), F.col("kms_key_arn")
    problem = (
        F.when((mode == "aws:kms") & key.isNull(), "kms_without_key")
        .when((mode == "aws:kms") & ~key.startswith("arn:aws"), "key_not_arn")
        .when((mode == "AES256") & key.isNotNull(), "key_with_aes")
        .when(~mode.isin("aws:kms", "AES256"), "unknown_mode")
    )
    return targets.select("bucket", "object_key", "sse_mode", "kms_key_arn", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def target_encryption_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encryption_audit(read_table(spark, tables_dir, "target_objects"))


TARGET_ENCRYPTION_AUDIT_SQL = """
WITH p AS (
  SELECT bucket, object_key, sse_mode, kms_key_arn,
         CASE WHEN sse_mode = 'aws:kms' AND kms_key_arn IS NULL THEN 'kms_without_key'
              WHEN sse_mode = 'aws:kms' AND NOT starts_with(kms_key_arn, 'arn:aws') THEN 'key_not_arn'
              WHEN sse_mode = 'AES256' AND kms_key_arn IS NOT NULL THEN 'key_with_aes'
              WHEN sse_mode NOT IN ('aws:kms', 'AES256') THEN 'unknown_mode' END AS problem
  FROM target_objects
)
SELECT * FROM p WHERE problem IS NOT NULL
"""


# --------------------------------------------------------------------------
# Duplicate content
# --------------------------------------------------------------------------

def duplicate_content(blobs: DataFrame) -> DataFrame:
    """Non-empty blobs stored more than once, grouped by their bytes.

    The group key is the pair of SHA-256 and MD5 digests plus the length,
    computed map-side, so only digests and ids cross the shuffle instead of
    the bytes themselves.
    """
    digests = blobs.where(F.octet_length("content") > 0).select(
        "object_id",
        F.sha2("content", 256).alias("sha256"),
        F.md5("content").alias("content_md5"),
        F.octet_length("content").cast("bigint").alias("size"),
    )
    return (
        digests.groupBy("sha256", "content_md5", "size")
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("object_id")).alias("object_ids"))
        .where(F.col("copies") >= 2)
        .select("content_md5", "size", "copies", "object_ids")
    )


def duplicate_blob_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_content(read_table(spark, tables_dir, "object_blobs"))


DUPLICATE_BLOB_CONTENT_SQL = """
SELECT md5(content) AS content_md5, CAST(octet_length(content) AS BIGINT) AS size,
       CAST(count(*) AS BIGINT) AS copies, list(object_id ORDER BY object_id) AS object_ids
FROM object_blobs
WHERE octet_length(content) > 0
GROUP BY content
HAVING count(*) >= 2
"""


# --------------------------------------------------------------------------
# Parts left behind by stopped chunked copies
# --------------------------------------------------------------------------

UPLOADS_AS_OF = dt.datetime(2027, 3, 1)
COPY_TIME_LIMIT = dt.timedelta(seconds=900)


def stopped_upload_parts(uploads: DataFrame, parts: DataFrame, as_of: dt.datetime = UPLOADS_AS_OF) -> DataFrame:
    """Staged parts, and their bytes, of copies that neither finished nor can
    still be running: they cost storage until someone removes them."""
    stopped = uploads.where(F.col("completed_at").isNull() & (F.col("started_at") < ntz(as_of - COPY_TIME_LIMIT)))
    return distinct_rows(parts, "upload_id", "part_number", "size").join(
        stopped.select("upload_id", "bucket", "object_key"), "upload_id"
    ).select("upload_id", "part_number", "bucket", "object_key", "size")


def copy_parts_commit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stopped_upload_parts(read_table(spark, tables_dir, "multipart_uploads"), read_table(spark, tables_dir, "upload_parts"))


COPY_PARTS_COMMIT_AUDIT_SQL = """
SELECT DISTINCT p.upload_id, p.part_number, u.bucket, u.object_key, p.size
FROM upload_parts p JOIN multipart_uploads u USING (upload_id)
WHERE u.completed_at IS NULL AND u.started_at < TIMESTAMP '2027-03-01 00:00:00' - INTERVAL 900 SECOND
"""
