"""CRC-32C of captured object bytes, whole and per part, as the copier
sends and checks them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.functions.checksums import crc32c, crc32c_parts, crc_base64
from sparklake.deploy import ship_package
from sparklake.sources.tables import distinct_rows, read_table

PART_SIZE = 4096


def blob_crcs(blobs: DataFrame) -> DataFrame:
    crc = crc32c(F.col("content"))
    return blobs.select(
        "object_id", F.octet_length("content").cast("bigint").alias("size"), crc.alias("crc32c")
    ).withColumn("crc32c_b64", crc_base64(F.col("crc32c")))


def blob_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return blob_crcs(read_table(spark, tables_dir, "object_blobs"))


def part_crcs(blobs: DataFrame, chunk: int = PART_SIZE) -> DataFrame:
    """One row per object and ``chunk``-byte part.  The part CRCs are
    computed in one pass over each object's bytes; only the small array of
    CRCs is exploded, never the bytes."""
    crcs = blobs.select(
        "object_id", F.octet_length("content").cast("bigint").alias("_size"),
        crc32c_parts(F.col("content"), F.lit(chunk).cast("bigint")).alias("_crcs"),
    )
    parts = crcs.select("object_id", "_size", F.posexplode("_crcs").alias("_i", "_crc"))
    start = F.col("_i").cast("bigint") * chunk
    return parts.select(
        "object_id",
        (F.col("_i") + 1).cast("int").alias("part_number"),
        start.alias("start_byte"),
        (F.least(start + chunk, F.col("_size")) - 1).alias("end_byte"),
        crc_base64(F.col("_crc")).alias("crc32c_b64"),
    )


def blob_part_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return part_crcs(read_table(spark, tables_dir, "object_blobs"))


# --------------------------------------------------------------------------
# Mirror copies whose stored checksum disagrees with the source bytes
# --------------------------------------------------------------------------

MIRROR_BUCKET = "dlh-hub-mirror"


def mirror_checksum_mismatches(blobs: DataFrame, targets: DataFrame) -> DataFrame:
    """Mirror copies whose recorded single-part CRC-32C differs from the
    CRC-32C of the source object's bytes.  Composite checksums of multipart
    uploads (``<crc>-<parts>``) depend on the part size and are not compared.

    The CRC is computed map-side for every captured object and only keys and
    checksums are joined, so object bytes never cross a shuffle.
    """
    key = F.concat(F.lit("mirror/"), F.col("bucket"), F.lit("/"), F.regexp_replace(F.col("object_key"), r"^/+", ""))
    src = blobs.select("object_id", key.alias("mirror_key"), crc_base64(crc32c(F.col("content"))).alias("source_crc32c"))
    tgt = targets.where(
        (F.col("bucket") == MIRROR_BUCKET) & F.col("checksum_crc32c").isNotNull() & ~F.col("checksum_crc32c").contains("-")
    ).select(F.col("object_key").alias("mirror_key"), F.col("checksum_crc32c").alias("target_crc32c"))
    return src.join(tgt, "mirror_key").where(F.col("source_crc32c") != F.col("target_crc32c")).select(
        "object_id", "mirror_key", "source_crc32c", "target_crc32c"
    )


def mirror_checksum_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return mirror_checksum_mismatches(read_table(spark, tables_dir, "object_blobs"),
                                      read_table(spark, tables_dir, "target_objects"))


# --------------------------------------------------------------------------
# Checksums of objects copied in parts
# --------------------------------------------------------------------------

CRC_TEXT = "^[A-Za-z0-9+/]{6}==$"  # base64 of four bytes


def composite_checksums(targets: DataFrame, uploads: DataFrame, parts: DataFrame) -> DataFrame:
    """Recorded composite checksums (``<crc>-<parts>``) against those that the
    parts of the object's latest finished upload give.

    The composite is the CRC-32C of the parts' own CRCs in part order.  An
    upload's parts meet in one row; stores allow at most 10,000 of them."""
    recorded = targets.where(F.col("checksum_crc32c").contains("-")).select(
        "bucket", "object_key", "etag", F.col("checksum_crc32c").alias("recorded"))
    latest = uploads.where(F.col("completed_at").isNotNull()).groupBy("bucket", "object_key", "etag").agg(
        F.max(F.struct("completed_at", "upload_id"))["upload_id"].alias("upload_id"))
    wanted = recorded.join(latest, ["bucket", "object_key", "etag"], "left")

    crc = F.when(F.col("checksum_crc32c").rlike(CRC_TEXT), F.hex(F.unbase64("checksum_crc32c")))
    joined = distinct_rows(parts, "upload_id", "part_number", "checksum_crc32c").join(
        wanted.select("upload_id"), "upload_id", "left_semi"
    ).groupBy("upload_id").agg(
        F.sort_array(F.collect_list(F.struct("part_number", crc.alias("crc")))).alias("crcs"))
    whole = ~F.exists("crcs", lambda p: p["crc"].isNull())
    expected = joined.select(
        "upload_id", F.size("crcs").alias("n"),
        F.when(whole, F.unhex(F.array_join(F.transform("crcs", lambda p: p["crc"]), ""))).alias("bytes"),
    ).select("upload_id", "n", crc_base64(crc32c(F.col("bytes"))).alias("crc")).select(
        "upload_id", F.concat("crc", F.lit("-"), F.col("n").cast("string")).alias("expected"))
    return wanted.join(expected, "upload_id", "left").select(
        "bucket", "object_key", "recorded", "expected",
        F.when(F.col("expected").isNull(), "unknown").when(F.col("expected") == F.col("recorded"), "match")
        .otherwise("mismatch").alias("result"))


def composite_checksum_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return composite_checksums(*[read_table(spark, tables_dir, t) for t in ("target_objects", "multipart_uploads", "upload_parts")])
