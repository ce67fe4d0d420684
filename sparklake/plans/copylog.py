"""Analytics over the copier's result log.

The copier ships one record per copied object at least once, so every job
first keeps one row per ``log_id`` (repeats are identical copies).  Records
arrive in ``received_at`` order, seconds to days after ``logged_at``.  All
aggregates below are hash aggregates with a partial step before the shuffle,
so the one hot target object that holds a large share of the log is combined
map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.functions.times import ntz
from sparklake.sources.tables import distinct_rows, read_table

MATCHED = "COPY_SUCCESS_SIZE_MATCHED"
MISMATCHED = "COPY_SUCCESS_SIZE_MISMATCHED"
FAILED = "COPY_FAILED"

# The copier's per-invocation time limit in seconds (the function timeout).
INVOCATION_LIMIT_SECONDS = 900.0


def is_success(status: Column) -> Column:
    return status.startswith("COPY_SUCCESS")


def load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "copy_log")


# --------------------------------------------------------------------------
# Daily outcome counts
# --------------------------------------------------------------------------

def daily_status(log: DataFrame) -> DataFrame:
    """Per calendar day of ``logged_at``: attempts, outcome counts, bytes
    copied by successful records and total copy seconds."""
    status = F.col("status")
    return (
        distinct_rows(log, "log_id", "logged_at", "status", "object_size", "execution_time")
        .groupBy(F.to_date("logged_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(status == MATCHED).alias("matched"),
            F.count_if(status == MISMATCHED).alias("mismatched"),
            F.count_if(status == FAILED).alias("failed"),
            F.coalesce(F.sum(F.when(is_success(status), F.col("object_size"))), F.lit(0)).cast("bigint").alias("bytes_copied"),
            F.coalesce(F.sum("execution_time"), F.lit(0.0)).alias("seconds"),
        )
    )


def copy_daily_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_status(load_log(spark, tables_dir))


COPY_DAILY_STATUS_SQL = """
WITH log AS (SELECT DISTINCT * FROM copy_log)
SELECT CAST(logged_at AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE status = 'COPY_SUCCESS_SIZE_MATCHED') AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE status = 'COPY_SUCCESS_SIZE_MISMATCHED') AS BIGINT) AS mismatched,
       CAST(count(*) FILTER (WHERE status = 'COPY_FAILED') AS BIGINT) AS failed,
       CAST(coalesce(sum(object_size) FILTER (WHERE status LIKE 'COPY_SUCCESS%'), 0) AS BIGINT) AS bytes_copied,
       coalesce(sum(execution_time), 0.0) AS seconds
FROM log
GROUP BY 1
"""


# --------------------------------------------------------------------------
# Failures grouped by the first line of their message
# --------------------------------------------------------------------------

def first_line(text: Column) -> Column:
    """Text up to, not including, the first CR or LF; null stays null."""
    return F.regexp_extract(text, r"^[^\r\n]*", 0)


def failures_by_message(log: DataFrame) -> DataFrame:
    return (
        distinct_rows(log.where(F.col("status") == FAILED), "log_id", "err_message", "logged_at")
        .groupBy(first_line(F.col("err_message")).alias("message"))
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def copy_failures_by_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failures_by_message(load_log(spark, tables_dir))


COPY_FAILURES_BY_MESSAGE_SQL = """
WITH log AS (SELECT DISTINCT * FROM copy_log WHERE status = 'COPY_FAILED')
SELECT regexp_extract(err_message, '^[^\\r\\n]*') AS message,
       CAST(count(*) AS BIGINT) AS failures,
       min(logged_at) AS first_seen,
       max(logged_at) AS last_seen
FROM log
GROUP BY 1
"""


# --------------------------------------------------------------------------
# Throughput by object-size band and checksum setting
# --------------------------------------------------------------------------

def size_band(size: Column) -> Column:
    """Object-size band used to choose chunk and batch sizes."""
    return (
        F.when(size < 5242880, "<5MiB")
        .when(size < 67108864, "5MiB-64MiB")
        .when(size < 1073741824, "64MiB-1GiB")
        .otherwise(">=1GiB")
    )


def throughput_by_band(log: DataFrame) -> DataFrame:
    ok = log.where(
        is_success(F.col("status")) & F.col("object_size").isNotNull() & F.col("execution_time").isNotNull()
    )
    return (
        distinct_rows(ok, "log_id", "object_size", "checksum_crc32c", "execution_time")
        .groupBy(
            size_band(F.col("object_size")).alias("band"),
            F.col("checksum_crc32c").isNotNull().alias("checksum_on"),
        )
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sum("object_size").cast("bigint").alias("bytes"),
            F.sum("execution_time").alias("seconds"),
        )
        .withColumn(
            "mb_per_s",
            F.when(F.col("seconds") != 0, F.col("bytes") / F.lit(1000000.0) / F.col("seconds")),
        )
    )


def copy_throughput_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throughput_by_band(load_log(spark, tables_dir))


COPY_THROUGHPUT_BY_BAND_SQL = """
WITH log AS (
  SELECT DISTINCT * FROM copy_log
  WHERE status LIKE 'COPY_SUCCESS%' AND object_size IS NOT NULL AND execution_time IS NOT NULL
), agg AS (
  SELECT CASE WHEN object_size < 5242880 THEN '<5MiB'
              WHEN object_size < 67108864 THEN '5MiB-64MiB'
              WHEN object_size < 1073741824 THEN '64MiB-1GiB'
              ELSE '>=1GiB' END AS band,
         checksum_crc32c IS NOT NULL AS checksum_on,
         CAST(count(*) AS BIGINT) AS copies,
         CAST(sum(object_size) AS BIGINT) AS bytes,
         sum(execution_time) AS seconds
  FROM log GROUP BY 1, 2
)
SELECT band, checksum_on, copies, bytes, seconds,
       CASE WHEN seconds <> 0 THEN bytes / 1000000.0 / seconds END AS mb_per_s
FROM agg
"""


# --------------------------------------------------------------------------
# Approximate copy-time percentiles per target bucket
# --------------------------------------------------------------------------

def time_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of copy time per target bucket.

    ``percentile_approx`` keeps a mergeable quantile sketch per bucket, so the
    bucket holding most records is summarised map-side; with ``accuracy`` 1e4
    the rank error is at most n/1e4.  ``n`` is exact.
    """
    rows = log.where(F.col("bucket_name").isNotNull() & F.col("execution_time").isNotNull())
    q = F.percentile_approx("execution_time", [0.5, 0.9, 0.99], accuracy)
    return (
        distinct_rows(rows, "log_id", "bucket_name", "execution_time")
        .groupBy("bucket_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "bucket_name", "n",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )


def copy_time_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_percentiles(load_log(spark, tables_dir))


# --------------------------------------------------------------------------
# Per-invocation time budget
# --------------------------------------------------------------------------

def invocation_budget(log: DataFrame, limit_seconds: float = INVOCATION_LIMIT_SECONDS) -> DataFrame:
    """Per copier invocation: objects, failures, timeouts and total copy time
    against the invocation limit, to find manifests that should be split."""
    failed = F.col("status") == FAILED
    total = F.coalesce(F.sum("execution_time"), F.lit(0.0))
    return (
        distinct_rows(log, "log_id", "request_id", "status", "err_message", "execution_time", "logged_at", "seq")
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.count_if(failed).alias("failures"),
            F.count_if(failed & F.col("err_message").startswith("Task timed out")).alias("timeouts"),
            total.alias("total_seconds"),
            F.min("logged_at").alias("first_logged"),
            F.max("logged_at").alias("last_logged"),
            F.max("seq").alias("max_seq"),
        )
        .select(
            "request_id", "objects", "failures", "timeouts", "total_seconds",
            (F.lit(limit_seconds) - F.col("total_seconds")).alias("headroom_seconds"),
            (F.col("total_seconds") > F.lit(0.75 * limit_seconds)).alias("near_limit"),
            "first_logged", "last_logged", "max_seq",
        )
    )


def invocation_budget_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invocation_budget(load_log(spark, tables_dir))


INVOCATION_BUDGET_CHECK_SQL = """
WITH log AS (SELECT DISTINCT * FROM copy_log), agg AS (
  SELECT request_id,
         CAST(count(*) AS BIGINT) AS objects,
         CAST(count(*) FILTER (WHERE status = 'COPY_FAILED') AS BIGINT) AS failures,
         CAST(count(*) FILTER (WHERE status = 'COPY_FAILED' AND starts_with(err_message, 'Task timed out')) AS BIGINT) AS timeouts,
         coalesce(sum(execution_time), 0.0) AS total_seconds,
         min(logged_at) AS first_logged,
         max(logged_at) AS last_logged,
         max(seq) AS max_seq
  FROM log GROUP BY request_id
)
SELECT request_id, objects, failures, timeouts, total_seconds,
       900.0 - total_seconds AS headroom_seconds,
       total_seconds > 675.0 AS near_limit,
       first_logged, last_logged, max_seq
FROM agg
"""


# --------------------------------------------------------------------------
# Arrival lateness of log records
# --------------------------------------------------------------------------

def arrival_lateness(log: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per day of ``logged_at``: records, records arriving more than
    ``late_after_seconds`` late, and the largest delay in whole seconds."""
    micros = F.timestamp_diff("MICROSECOND", F.col("logged_at"), F.col("received_at"))
    delay = F.floor(micros / F.lit(1000000)).cast("bigint")
    return (
        distinct_rows(log, "log_id", "logged_at", "received_at")
        .select(F.to_date("logged_at").alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("delay") > late_after_seconds).alias("late_records"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def log_arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_lateness(load_log(spark, tables_dir))


LOG_ARRIVAL_LATENESS_SQL = """
WITH log AS (
  SELECT DISTINCT log_id, logged_at, received_at FROM copy_log
), d AS (
  SELECT CAST(logged_at AS DATE) AS day,
         CAST(floor((epoch_us(received_at) - epoch_us(logged_at)) / 1000000.0) AS BIGINT) AS delay
  FROM log
)
SELECT day, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late_records,
       max(delay) AS max_delay_seconds
FROM d GROUP BY day
"""


# --------------------------------------------------------------------------
# Approximate distinct targets written per day
# --------------------------------------------------------------------------

def distinct_targets_daily(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct (bucket, object) targets written per day.

    A DataSketches HLL sketch per day is built map-side and merged, so neither
    a de-duplication shuffle nor an exact distinct set is needed; repeated log
    rows hash to the same coupon and count once.  Small days stay exact (the
    sketch keeps a coupon list until it fills) and ``lg_config_k`` 14 gives a
    relative standard error near 0.8% on large ones.
    """
    ok = log.where(is_success(F.col("status")))
    return (
        ok.groupBy(F.to_date("logged_at").alias("day"))
        .agg(F.hll_sketch_agg(pair_key(F.col("bucket_name"), F.col("object_name")), lg_config_k).alias("sketch"))
        .select("day", F.hll_sketch_estimate("sketch").alias("approx_targets"))
    )


def pair_key(first: Column, second: Column) -> Column:
    """Unambiguous single string for a pair of names: each part is length
    prefixed, and a null part keeps its own marker, so (null, x), ('', x)
    and (x, '') stay three different pairs."""
    def part(c: Column) -> Column:
        return F.concat(F.coalesce(F.length(c).cast("string"), F.lit("-")), F.lit(":"), F.coalesce(c, F.lit("")))

    return F.concat(part(first), part(second))


def distinct_targets_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_targets_daily(load_log(spark, tables_dir))


# --------------------------------------------------------------------------
# Loading the at-least-once log exactly once
# --------------------------------------------------------------------------

LOG_COLUMNS = [
    "log_id", "request_id", "seq", "logged_at", "received_at", "status", "bucket_name", "object_name",
    "object_size", "parts", "etag", "execution_time", "checksum_crc32c", "kms_key_arn", "err_code", "err_message",
]


def received_batches(log: DataFrame, batch_format: str):
    """Batches of the log by arrival period, oldest first: (batch_id, rows)."""
    from sparklake.operators.merge import period_batches

    return period_batches(log, "received_at", batch_format)


def load_once(spark: SparkSession, log: DataFrame, target: str, batch_format: str = "yyyy-MM") -> DataFrame:
    """Merge arrival batches of the log into the table at ``target`` on
    ``log_id``: each batch adds only records whose id the table lacks.

    Every batch is committed through the table's ledger, so loading a batch
    again after a restart adds nothing.  Only ``log_id`` and ``logged_at`` of
    the table are read back to anti-join against, and only in the batch's
    ``logged_at`` range.
    """
    from sparklake.operators.merge import VersionedTable, apply_batches

    table = VersionedTable(spark, target)

    def step(current, batch):
        fresh = distinct_rows(batch, *LOG_COLUMNS)
        if current is not None:
            # Copies of a record share its logged_at, so only table rows in
            # the batch's logged_at range can repeat it; that range filter
            # reaches the Parquet scans and skips older files.
            lo, hi = batch.agg(F.min("logged_at"), F.max("logged_at")).first()
            if lo is not None:
                seen = current.where(F.col("logged_at").between(ntz(lo), ntz(hi))).select("log_id")
                fresh = fresh.join(seen, "log_id", "left_anti")
        return "delta", fresh

    result = apply_batches(table, received_batches(log, batch_format), step)
    return result.select(*LOG_COLUMNS) if result is not None else log.select(*LOG_COLUMNS).limit(0)


def copy_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sparklake.sources.tables import workspace

    return load_once(spark, load_log(spark, tables_dir), workspace(spark, "copy_log_dedup"))


COPY_LOG_DEDUP_SQL = """
SELECT DISTINCT log_id, request_id, seq, logged_at, received_at, status, bucket_name, object_name,
       object_size, parts, etag, execution_time, checksum_crc32c, kms_key_arn, err_code, err_message
FROM copy_log
"""


# --------------------------------------------------------------------------
# Current state of every mirror object
# --------------------------------------------------------------------------

STATE_SCHEMA = (
    "bucket_name string, object_name string, writes bigint, "
    "latest struct<logged_at:timestamp_ntz,log_id:bigint,status:string,object_size:bigint,etag:string>"
)


def _latest(df: DataFrame) -> Column:
    return F.struct("logged_at", "log_id", "status", "object_size", "etag")


def _combine_states(states: DataFrame) -> DataFrame:
    """Merge per-target states: writes add up, the greater latest record
    wins.  Both are associative, so deltas combine in any order."""
    return states.groupBy("bucket_name", "object_name").agg(
        F.sum("writes").cast("bigint").alias("writes"), F.max("latest").alias("latest")
    )


def mirror_state(spark: SparkSession, log: DataFrame, target: str, batch_format: str = "yyyy-MM",
                 compact_every: int = 16) -> DataFrame:
    """Upsert successful writes, batch by batch, into a state table with one
    row per target object: the number of writes and the latest record by
    (logged_at, log_id).

    Each batch is reduced to one row per target (a partial aggregate before
    the shuffle, so the hot target object collapses map-side) and committed
    as a delta; every ``compact_every`` deltas the state is compacted into a
    snapshot.  Reading combines deltas by summing writes and keeping the
    greater record, so an older record never overwrites a newer one whatever
    the batch order, and the ledger makes a repeated batch a no-op.
    """
    from sparklake.operators.merge import VersionedTable, apply_batches

    ok = log.where(is_success(F.col("status")))
    table = VersionedTable(spark, target, STATE_SCHEMA)

    def step(current, batch):
        per_target = distinct_rows(
            batch, "log_id", "bucket_name", "object_name", "logged_at", "status", "object_size", "etag"
        ).groupBy("bucket_name", "object_name").agg(
            F.count(F.lit(1)).alias("writes"), F.max(_latest(batch)).alias("latest")
        )
        entries = table.ledger()
        last_snapshot = max((i for i, (_, _, k) in enumerate(entries) if k == "snapshot"), default=-1)
        if current is not None and len(entries) - last_snapshot - 1 >= compact_every:
            return "snapshot", _combine_states(current.unionByName(per_target))
        return "delta", per_target

    state = apply_batches(table, received_batches(ok, batch_format), step)
    state = _combine_states(state) if state is not None else spark.createDataFrame([], STATE_SCHEMA)
    return state.select(
        "bucket_name", "object_name", "writes",
        F.col("latest.status").alias("status"), F.col("latest.object_size").alias("object_size"),
        F.col("latest.etag").alias("etag"), F.col("latest.logged_at").alias("last_written"),
    )


def mirror_state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    from sparklake.sources.tables import workspace

    return mirror_state(spark, load_log(spark, tables_dir), workspace(spark, "mirror_state_merge"))


MIRROR_STATE_MERGE_SQL = """
WITH ok AS (SELECT DISTINCT * FROM copy_log WHERE status LIKE 'COPY_SUCCESS%'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY bucket_name, object_name ORDER BY logged_at DESC, log_id DESC) AS rn,
         count(*) OVER (PARTITION BY bucket_name, object_name) AS writes
  FROM ok
)
SELECT bucket_name, object_name, CAST(writes AS BIGINT) AS writes, status, object_size, etag,
       logged_at AS last_written
FROM r WHERE rn = 1
"""
