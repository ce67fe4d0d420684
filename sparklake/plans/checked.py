"""Copies whose target refuses damaged uploads.

Every upload carries the CRC-32C of the bytes that were read.  The target
compares it with the bytes that arrived and refuses others; only the refused
upload is read and sent again.  An object of several parts is assembled once all
of them are accepted, so a failed object leaves nothing at the target.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.deploy import ship_package
from sparklake.plans import manifests as mf
from sparklake.plans import transfer as tr
from sparklake.sources.stores import Refused, Stores

TRIES = 3
PART_BYTES = 64 << 20
SENT_SCHEMA = "req_id string, part_number int, ok boolean, tries int, size bigint, crc32c string, err_message string"
SENT_FIELDS = [c.split()[0] for c in SENT_SCHEMA.split(", ")]

Link = Callable[[object, int, Iterator[bytes]], Iterator[bytes]]


def send(upload, stores: Stores, path: str, tries: int, link: Link | None) -> tuple:
    """Send one upload until the target accepts it, at most ``tries`` times."""
    source, target = stores.get(upload.src_scheme), stores.get(upload.tgt_scheme)
    attempt, length = 0, int(upload.end_byte - upload.start_byte + 1)
    while True:
        attempt += 1
        seen = tr.Digest()
        read = seen.of(tr.read_chunks(source, upload.source_bucket, upload.source_key, start=int(upload.start_byte), length=length))
        try:
            size = target.write_atomic(path, link(upload, attempt, read) if link else read, checksum=seen.crc_value)
            if size != length:
                target.remove(path)
                raise IOError(f"short read: {size} of {length} bytes")
            return upload.req_id, upload.part_number, True, attempt, size, seen.crc(), None
        except Exception as exc:
            if not isinstance(exc, Refused) or attempt == tries:
                return upload.req_id, upload.part_number, False, attempt, None, None, f"{type(exc).__name__}: {exc}"


def copy_checked(spark: SparkSession, objects: DataFrame, stores: Stores, state: str, part_bytes: int = PART_BYTES,
                 tries: int = TRIES, link: Link | None = None) -> DataFrame:
    """Mirror listed objects (``object_id``, ``bucket``, ``object_key``) with a
    checksum on every upload; one row per object with its ``status``, the
    ``tries`` of its last upload, and ``size`` and ``crc32c_b64`` of the whole
    target object, null on failure.

    Objects of up to ``part_bytes`` are one upload, others parts of that size.
    ``link`` stands for the way to the target: it gets an upload, the number of
    the try and the bytes read, and gives the bytes that arrive.  ``state`` is a
    new folder of this run.
    """
    ship_package(spark)
    requests = tr.mirror_requests(objects, chunk_size=part_bytes)
    tr.plan_from_requests(requests, stores, 0).write.parquet(f"{state}/plan")
    plan = spark.read.parquet(f"{state}/plan")
    known = plan.where(F.col("path").isin("whole", "chunked"))
    ranges = mf.plan_parts(known.select("manifest_id", "seq", F.lit(True).alias("exists"), "size", "chunk_size"), min_multipart=0)
    where_to = ["req_id", "src_scheme", "source_bucket", "source_key", "tgt_scheme", "target_bucket", "target_key"]
    uploads = ranges.drop("path").join(known.select("manifest_id", "seq", "parts", *where_to), ["manifest_id", "seq"])
    prefix = f"checked-{uuid.uuid4().hex}"

    def run(batches):
        for pdf in batches:
            out = []
            for u in pdf.itertuples(index=False):
                target = stores.get(u.tgt_scheme)
                path = target.path(u.target_bucket, u.target_key) if u.parts == 1 else target.staged_part(prefix, u.req_id, int(u.part_number))
                out.append(send(u, stores, path, tries, link))
            yield pd.DataFrame(out, columns=SENT_FIELDS).astype({"size": "Int64"})

    tasks = tr.task_count(uploads, F.col("end_byte") - F.col("start_byte") + 1 + tr.REQUEST_BYTES)
    uploads.repartition(tasks).mapInPandas(run, SENT_SCHEMA).write.parquet(f"{state}/sent")
    sent = spark.read.schema(SENT_SCHEMA).parquet(f"{state}/sent")
    per_object = sent.groupBy("req_id").agg(
        F.count_if("ok").alias("n_ok"), F.max_by("tries", "part_number").alias("tries"), F.min("err_message").alias("part_error"),
        F.max("size").alias("sent_size"), F.max("crc32c").alias("sent_crc"))
    told = known.join(per_object, "req_id")
    in_parts = told.where("parts > 1").select(*where_to, "checksum", "size", F.col("parts").alias("n_parts"), "n_ok", "part_error")
    tr.commit_parts(in_parts, stores, prefix).write.parquet(f"{state}/committed")
    for store in stores.by_scheme.values():
        store.remove_dir(store.staging(prefix))

    whole = told.where("parts = 1").select("req_id", (F.col("n_ok") == 1).alias("ok"), F.col("sent_size").alias("size"), F.col("sent_crc").alias("crc32c"))
    done = whole.unionByName(spark.read.schema(tr.RECEIPT_SCHEMA).parquet(f"{state}/committed").select(whole.columns))
    done = done.select("req_id", "ok", F.col("size").alias("target_size"), "crc32c").join(per_object.select("req_id", "tries"), "req_id")
    ok = F.coalesce("ok", F.lit(False))
    status = F.when(~ok, mf.FAILED).when(F.col("target_size") == F.col("size"), mf.MATCHED).otherwise(mf.MISMATCHED)
    return plan.join(done, "req_id", "left").select(
        F.col("manifest_id").alias("object_id"), status.alias("status"), F.coalesce("tries", F.lit(0)).alias("tries"),
        F.when(ok, F.col("target_size")).alias("size"), F.when(ok, F.col("crc32c")).alias("crc32c_b64"))
