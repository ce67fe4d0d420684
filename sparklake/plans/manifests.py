"""From received copy manifests to planned byte ranges.

``validate`` checks every payload against the copier's schema and lists all
violations; an invalid manifest copies nothing.  ``resolve`` flattens valid
manifests to one request per item with defaults applied, URI templates
expanded for the run's timestamp and URIs split into bucket and key.
``stat`` attaches the source object's size and tag from the store listing,
``plan_parts`` chooses whole or chunked copy and numbers the byte ranges, and
``reconcile`` compares source and target sizes into the copier's status.

Manifests are delivered at least once; repeats of a ``manifest_id`` are
identical, so each is kept once.  Items per manifest are skewed (1 to
hundreds) and one target object draws a tenth of all items: exploding items
is map-side, and the joins on skewed keys rely on adaptive skew-join
splitting because the listing side holds one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.functions.payload import member, variant_errors
from sparklake.functions.uris import checksum_flag, expand_template, sse_mode, uri_bucket, uri_key
from sparklake.sources.tables import distinct_rows, read_table

DEFAULT_CHUNK_SIZE = 67108864
DEFAULT_MAX_WORKERS = 2
MIN_MULTIPART = 5242880
RUN_TS = dt.datetime(2026, 3, 5, 10, 0, 0)

MATCHED = "COPY_SUCCESS_SIZE_MATCHED"
MISMATCHED = "COPY_SUCCESS_SIZE_MISMATCHED"
FAILED = "COPY_FAILED"


def load_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, tables_dir, "copy_manifests"), "manifest_id", "received_at", "caller", "payload")


# --------------------------------------------------------------------------
# Validation
# --------------------------------------------------------------------------

def parsed(manifests: DataFrame) -> DataFrame:
    """Manifests with their payload parsed once into a variant ``_v``."""
    return manifests.withColumn("_v", F.try_parse_json("payload"))


def validate(manifests: DataFrame) -> DataFrame:
    errors = variant_errors(F.col("_v"))
    return parsed(manifests).select("manifest_id", errors.alias("errors")).select(
        "manifest_id",
        (F.size("errors") == 0).alias("valid"),
        F.size("errors").cast("int").alias("error_count"),
        "errors",
    )


def validate_copy_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate(load_manifests(spark, tables_dir))


# --------------------------------------------------------------------------
# Resolution into requests
# --------------------------------------------------------------------------

REQUEST_COLUMNS = [
    "manifest_id", "seq", "source_uri", "target_uri", "source_bucket", "source_key", "target_bucket",
    "target_key", "chunk_size", "max_workers", "checksum", "kms_key_arn", "sse_mode", "error",
]


def resolve(manifests: DataFrame, run_ts: dt.datetime | Column = RUN_TS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One request per item of each valid manifest.

    Options come from the item, else the manifest's ``defaults``, else the
    copier's defaults.  Both URIs are expanded with ``run_ts`` (a moment, or one
    of the ``keep`` columns); a bad template sets ``error = 'template'`` and nulls the URI, bucket and key columns.
    ``keep`` names extra manifest columns to carry along.
    """
    v = F.col("_v")
    listed = F.when(F.size(variant_errors(v)) == 0, F.variant_get(v, "$.objects", "array<variant>"))
    # a plain filter on validity would move into the scan, where one task checks a whole file
    items = parsed(manifests).select(
        "manifest_id", *keep, F.posexplode_outer(listed).alias("pos", "item"), member(v, "defaults").alias("defaults"),
    ).where(F.col("pos").isNotNull())

    def option(key: str, type_: str):
        return F.coalesce(
            F.try_variant_get("item", f"$.{key}", type_), F.try_variant_get("defaults", f"$.{key}", type_)
        )

    def whole_number(key: str, default: int):
        """The first stated number; one beyond 64 bits counts as the largest
        or smallest."""
        def stated(v: str):
            return F.coalesce(
                F.try_variant_get(v, f"$.{key}", "bigint"),
                F.when(F.try_variant_get(v, f"$.{key}", "double") >= 2.0 ** 63, F.lit((1 << 63) - 1))
                .when(F.try_variant_get(v, f"$.{key}", "double") <= -2.0 ** 63, F.lit(-(1 << 63))),
            )
        return F.coalesce(stated("item"), stated("defaults"), F.lit(default).cast("bigint"))

    src_raw = F.variant_get("item", "$.source_uri", "string")
    tgt_raw = F.variant_get("item", "$.target_uri", "string")
    src, src_ok = expand_template(src_raw, run_ts)
    tgt, tgt_ok = expand_template(tgt_raw, run_ts)
    ok = src_ok & tgt_ok
    kms = option("kms_key_arn", "string")
    resolved = items.select(
        "manifest_id", *keep,
        (F.col("pos") + 1).cast("int").alias("seq"),
        F.when(ok, src).alias("source_uri"),
        F.when(ok, tgt).alias("target_uri"),
        whole_number("chunk_size", DEFAULT_CHUNK_SIZE).alias("chunk_size"),
        whole_number("max_workers", DEFAULT_MAX_WORKERS).alias("max_workers"),
        checksum_flag(option("checksum", "string")).alias("checksum"),
        kms.alias("kms_key_arn"),
        sse_mode(kms).alias("sse_mode"),
        F.when(~ok, F.lit("template")).alias("error"),
    )
    return resolved.select(
        *REQUEST_COLUMNS[:4],
        uri_bucket(F.col("source_uri")).alias("source_bucket"),
        uri_key(F.col("source_uri")).alias("source_key"),
        uri_bucket(F.col("target_uri")).alias("target_bucket"),
        uri_key(F.col("target_uri")).alias("target_key"),
        *REQUEST_COLUMNS[8:], *keep,
    )


def resolve_copy_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve(load_manifests(spark, tables_dir))


# --------------------------------------------------------------------------
# Source existence and size from the listing
# --------------------------------------------------------------------------

def listing_by_key(listing: DataFrame) -> DataFrame:
    """One listing row per (bucket, key): the latest generation if a key was
    listed more than once."""
    packed = F.max(F.struct("updated_at", "generation", "object_id", "size", "etag")).alias("_l")
    return listing.groupBy("bucket", "object_key").agg(packed).select(
        "bucket", "object_key", F.col("_l.size").alias("size"), F.col("_l.etag").alias("etag")
    )


def stat(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Attach existence, size and tag of each request's source object."""
    ok = requests.where(F.col("error").isNull())
    src = listing_by_key(listing).select(
        F.col("bucket").alias("_b"), F.col("object_key").alias("_k"), "size", "etag"
    )
    j = ok.join(src, (F.col("source_bucket") == F.col("_b")) & (F.col("source_key") == F.col("_k")), "left")
    return j.select(
        "manifest_id", "seq", "source_bucket", "source_key",
        F.col("_b").isNotNull().alias("exists"), "size", "etag",
        *[c for c in requests.columns if c not in ("manifest_id", "seq", "source_bucket", "source_key")],
    )


STAT_COLUMNS = ["manifest_id", "seq", "source_bucket", "source_key", "exists", "size", "etag"]


def stat_copy_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = resolve(load_manifests(spark, tables_dir))
    listing = read_table(spark, tables_dir, "source_objects")
    return stat(requests, listing).select(*STAT_COLUMNS)


# --------------------------------------------------------------------------
# Whole or chunked copy, and byte ranges
# --------------------------------------------------------------------------

PART_BLOCK = 65536


MAX_PARTS = (1 << 31) - 1  # part numbers are 32-bit


def part_count(size: str, chunk: str):
    """Parts of a non-empty object; sizes near the largest long don't overflow."""
    return F.expr(f"({size} - 1) div {chunk} + 1")


def plan_parts(stats: DataFrame, min_multipart: int = MIN_MULTIPART, size_col: str = "size") -> DataFrame:
    """Byte ranges per request whose source exists.

    Whole copy (one range) when the object is smaller than ``min_multipart``
    or not larger than its chunk size; otherwise ``ceil(size / chunk)``
    ranges, or one ``error`` row when the chunk size is not positive or gives
    more than ``MAX_PARTS`` ranges.  A huge
    object with a tiny chunk expands to millions of ranges, so ranges are
    generated in blocks: blocks are spread over tasks first, then each block
    expands locally.
    """
    s, c = F.col(size_col), F.col("chunk_size")
    base = stats.where(F.col("exists"))
    path = F.when((s < min_multipart) | (s <= c), "whole").when(c <= 0, "error").when(
        part_count(size_col, "chunk_size") > MAX_PARTS, "error").otherwise("chunked")
    planned = base.select("manifest_id", "seq", s.alias("_s"), c.alias("_c"), path.alias("path"))
    parts = F.when(F.col("path") == "chunked", part_count("_s", "_c")).otherwise(F.lit(1))
    blocks = planned.withColumn("_n", parts).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.expr(f"(_n - 1) div {PART_BLOCK}")))
    )
    spread = blocks.repartition("manifest_id", "seq", "_block")
    first = F.col("_block") * PART_BLOCK + 1
    last = F.least(F.col("_n"), (F.col("_block") + 1) * PART_BLOCK)
    ranges = spread.withColumn("_p", F.explode(F.sequence(first, last)))
    p = F.col("_p").cast("bigint")
    chunked_start = (p - 1) * F.col("_c")
    chunked_end = F.least(p * F.col("_c"), F.col("_s")) - 1
    return ranges.select(
        "manifest_id", "seq", "path",
        F.when(F.col("path") != "error", F.col("_p").cast("int")).alias("part_number"),
        F.when(F.col("path") == "whole", F.lit(0).cast("bigint")).when(F.col("path") == "chunked", chunked_start).alias("start_byte"),
        F.when(F.col("path") == "whole", F.col("_s") - 1).when(F.col("path") == "chunked", chunked_end).alias("end_byte"),
    )


def plan_copy_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = resolve(load_manifests(spark, tables_dir))
    return plan_parts(stat(requests, read_table(spark, tables_dir, "source_objects")))


# --------------------------------------------------------------------------
# Size reconciliation against the target listing
# --------------------------------------------------------------------------

def reconcile(stats: DataFrame, targets: DataFrame) -> DataFrame:
    tgt = distinct_rows(targets, "bucket", "object_key", "size").select(
        F.col("bucket").alias("_tb"), F.col("object_key").alias("_tk"), F.col("size").alias("target_size")
    )
    j = stats.where(F.col("exists")).join(
        tgt, (F.col("target_bucket") == F.col("_tb")) & (F.col("target_key") == F.col("_tk")), "left"
    )
    status = (
        F.when(F.col("_tb").isNull(), FAILED)
        .when(F.col("target_size").eqNullSafe(F.col("size")), MATCHED)
        .otherwise(MISMATCHED)
    )
    return j.select("manifest_id", "seq", F.col("size").alias("source_size"), "target_size", status.alias("status"))


def reconcile_copy_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = resolve(load_manifests(spark, tables_dir))
    stats = stat(requests, read_table(spark, tables_dir, "source_objects"))
    return reconcile(stats, read_table(spark, tables_dir, "target_objects"))


# --------------------------------------------------------------------------
# Daily volume of received manifests
# --------------------------------------------------------------------------

def daily_volume(manifests: DataFrame) -> DataFrame:
    errors = variant_errors(F.col("_v"))
    items = F.coalesce(F.size(F.try_variant_get(F.col("_v"), "$.objects", "array<variant>")), F.lit(0))
    checked = parsed(manifests).select(
        "manifest_id", "caller", F.to_date("received_at").alias("day"),
        (F.size(errors) == 0).alias("valid"), items.alias("n_items"),
    )
    return checked.groupBy("day", "caller").agg(
        F.count_distinct("manifest_id").alias("manifests"),
        F.count_if("valid").alias("valid_manifests"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("n_items")).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias("items"),
    )


def manifest_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_volume(load_manifests(spark, tables_dir))


# --------------------------------------------------------------------------
# Targets requested more than once
# --------------------------------------------------------------------------

def repeated_targets(requests: DataFrame) -> DataFrame:
    """Targets written by two or more requests, and the request that writes
    last by (received_at, manifest_id, seq)."""
    ok = requests.where(F.col("error").isNull())
    last = F.max(F.struct("received_at", "manifest_id", "seq", "source_uri")).alias("_last")
    return (
        ok.groupBy("target_bucket", "target_key")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct(F.struct("source_bucket", "source_key")).alias("distinct_sources"),
            last,
        )
        .where(F.col("requests") >= 2)
        .select(
            "target_bucket", "target_key", "requests", "distinct_sources",
            F.col("_last.manifest_id").alias("last_manifest_id"),
            F.col("_last.seq").alias("last_seq"),
            F.col("_last.source_uri").alias("last_source_uri"),
        )
    )


def repeated_target_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_targets(resolve(load_manifests(spark, tables_dir), keep=("received_at",)))


# --------------------------------------------------------------------------
# Violations by rule and path pattern
# --------------------------------------------------------------------------

def violation_summary(manifests: DataFrame) -> DataFrame:
    """How often each kind of violation occurs: per rule and JSON-pointer
    pattern (item indexes replaced by ``*``), the manifests it rejects and
    its occurrences, to show callers which payload mistakes are common."""
    errors = validate(manifests).select("manifest_id", F.explode("errors").alias("e"))
    return errors.groupBy(
        F.col("e.rule").alias("rule"), F.regexp_replace(F.col("e.path"), r"/[0-9]+(?=/|$)", "/*").alias("path_pattern")
    ).agg(
        F.count_distinct("manifest_id").alias("manifests"), F.count(F.lit(1)).alias("violations")
    )


def manifest_violation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return violation_summary(load_manifests(spark, tables_dir))
