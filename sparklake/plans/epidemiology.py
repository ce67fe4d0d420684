"""Jobs over the daily public-health warehouse table.

One row per location and date; counts may be null and ``new_confirmed`` may
be negative (a correction).  Rows can be restated weeks later, which shows in
``last_updated``.  Per-location windows are bounded by the number of days of
one location, and country or table-wide aggregates use partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklake.operators.merge import VersionedTable, apply_batches, latest_by_key, period_batches
from sparklake.sources.tables import read_table, workspace

COLUMNS = [
    "location_key", "date", "country_code", "subregion1_code", "new_confirmed", "new_deceased",
    "new_recovered", "new_tested", "cumulative_confirmed", "cumulative_deceased", "cumulative_tested",
    "population", "last_updated",
]


def load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "epidemiology")


# --------------------------------------------------------------------------
# Seven-day rolling mean
# --------------------------------------------------------------------------

def rolling_average(epi: DataFrame, days: int = 7) -> DataFrame:
    """Mean of ``new_confirmed`` over the ``days`` calendar days ending at each
    row's date.  Missing dates contribute nothing; a range frame over the day
    number keeps gaps honest."""
    w = (
        Window.partitionBy("location_key")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-(days - 1), 0)
    )
    return epi.select(
        "location_key", "date", "new_confirmed",
        F.count("new_confirmed").over(w).cast("int").alias("days_with_data"),
        F.avg("new_confirmed").over(w).alias("avg_new_confirmed_7d"),
    )


def epidemiology_rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_average(load(spark, tables_dir))


EPIDEMIOLOGY_ROLLING_AVERAGE_SQL = """
SELECT location_key, date, new_confirmed,
       CAST(count(new_confirmed) OVER w AS INTEGER) AS days_with_data,
       avg(new_confirmed) OVER w AS avg_new_confirmed_7d
FROM epidemiology
WINDOW w AS (PARTITION BY location_key ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


# --------------------------------------------------------------------------
# Cumulative count check
# --------------------------------------------------------------------------

def cumulative_check(epi: DataFrame) -> DataFrame:
    """Rows whose ``cumulative_confirmed`` differs from the running sum of
    daily counts (nulls as 0) up to and including that date."""
    w = (
        Window.partitionBy("location_key")
        .orderBy("date")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = F.sum(F.coalesce(F.col("new_confirmed"), F.lit(0))).over(w)
    return (
        epi.select("location_key", "date", "cumulative_confirmed", running.cast("bigint").alias("running_total"))
        .where(F.col("cumulative_confirmed").isNotNull() & (F.col("cumulative_confirmed") != F.col("running_total")))
        .withColumn("difference", F.col("cumulative_confirmed") - F.col("running_total"))
    )


def epidemiology_cumulative_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_check(load(spark, tables_dir))


EPIDEMIOLOGY_CUMULATIVE_CHECK_SQL = """
WITH r AS (
  SELECT location_key, date, cumulative_confirmed,
         CAST(sum(coalesce(new_confirmed, 0)) OVER (PARTITION BY location_key ORDER BY date
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
  FROM epidemiology
)
SELECT location_key, date, cumulative_confirmed, running_total,
       cumulative_confirmed - running_total AS difference
FROM r
WHERE cumulative_confirmed IS NOT NULL AND cumulative_confirmed <> running_total
"""


# --------------------------------------------------------------------------
# Country rollup
# --------------------------------------------------------------------------

def country_rollup(epi: DataFrame) -> DataFrame:
    """Daily totals per country, per-country subtotals (date null) and a
    grand total (both null)."""
    return (
        epi.rollup("country_code", "date")
        .agg(
            F.count_distinct("location_key").alias("locations"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("new_confirmed").cast("bigint").alias("new_confirmed"),
            F.sum("new_deceased").cast("bigint").alias("new_deceased"),
            F.sum("new_tested").cast("bigint").alias("new_tested"),
        )
    )


def epidemiology_country_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_rollup(load(spark, tables_dir))


EPIDEMIOLOGY_COUNTRY_ROLLUP_SQL = """
SELECT country_code, date,
       CAST(count(DISTINCT location_key) AS BIGINT) AS locations,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(new_confirmed) AS BIGINT) AS new_confirmed,
       CAST(sum(new_deceased) AS BIGINT) AS new_deceased,
       CAST(sum(new_tested) AS BIGINT) AS new_tested
FROM epidemiology
GROUP BY ROLLUP (country_code, date)
"""


# --------------------------------------------------------------------------
# Top locations
# --------------------------------------------------------------------------

def top_locations(epi: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations with the largest total of ``new_confirmed``.

    ``orderBy().limit(k)`` plans a TakeOrderedAndProject: each partition keeps
    its own top k and only those rows meet in one task.
    """
    totals = epi.groupBy("location_key").agg(
        F.coalesce(F.sum("new_confirmed"), F.lit(0)).cast("bigint").alias("total_confirmed")
    )
    top = totals.orderBy(F.col("total_confirmed").desc(), F.col("location_key").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_confirmed").desc(), F.col("location_key").asc()))
    return top.select(rank.cast("int").alias("rank"), "location_key", "total_confirmed")


def epidemiology_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_locations(load(spark, tables_dir))


EPIDEMIOLOGY_TOP_LOCATIONS_SQL = """
WITH t AS (
  SELECT location_key, CAST(coalesce(sum(new_confirmed), 0) AS BIGINT) AS total_confirmed
  FROM epidemiology GROUP BY location_key
)
SELECT CAST(row_number() OVER (ORDER BY total_confirmed DESC, location_key) AS INTEGER) AS rank,
       location_key, total_confirmed
FROM t
ORDER BY total_confirmed DESC, location_key
LIMIT 10
"""


# --------------------------------------------------------------------------
# Weekly growth
# --------------------------------------------------------------------------

def weekly_growth(epi: DataFrame) -> DataFrame:
    """Weekly (Monday-based) confirmed cases per location and growth against
    the previous calendar week when that week has rows."""
    weekly = epi.groupBy("location_key", F.trunc("date", "week").alias("week_start")).agg(
        F.sum("new_confirmed").cast("bigint").alias("weekly_confirmed")
    )
    w = Window.partitionBy("location_key").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(prev_week == F.date_sub("week_start", 7), F.lag("weekly_confirmed").over(w))
    out = weekly.select("location_key", "week_start", "weekly_confirmed", prev.alias("prev_week_confirmed"))
    growth = F.when(
        F.col("weekly_confirmed").isNotNull() & (F.col("prev_week_confirmed") > 0),
        F.col("weekly_confirmed") / F.col("prev_week_confirmed") - F.lit(1.0),
    )
    return out.withColumn("growth", growth)


def epidemiology_weekly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_growth(load(spark, tables_dir))


EPIDEMIOLOGY_WEEKLY_GROWTH_SQL = """
WITH w AS (
  SELECT location_key, CAST(date_trunc('week', date) AS DATE) AS week_start,
         CAST(sum(new_confirmed) AS BIGINT) AS weekly_confirmed
  FROM epidemiology GROUP BY 1, 2
)
SELECT a.location_key, a.week_start, a.weekly_confirmed,
       b.weekly_confirmed AS prev_week_confirmed,
       CASE WHEN a.weekly_confirmed IS NOT NULL AND b.weekly_confirmed > 0
            THEN a.weekly_confirmed / b.weekly_confirmed - 1 END AS growth
FROM w a LEFT JOIN w b
  ON a.location_key = b.location_key AND b.week_start = a.week_start - INTERVAL 7 DAYS
"""


# --------------------------------------------------------------------------
# Approximate quantiles per country
# --------------------------------------------------------------------------

def case_quantiles(epi: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of daily ``new_confirmed`` per country, from a
    mergeable sketch; values are taken from the data, never interpolated."""
    q = F.percentile_approx("new_confirmed", [0.5, 0.9, 0.99], accuracy)
    return (
        epi.where(F.col("new_confirmed").isNotNull())
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("country_code", "n", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def epidemiology_case_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_quantiles(load(spark, tables_dir))


# --------------------------------------------------------------------------
# Late restatements
# --------------------------------------------------------------------------

def late_restatements(epi: DataFrame, min_days: int = 2) -> DataFrame:
    """Rows whose last update came ``min_days`` or more calendar days after
    their date."""
    delay = F.date_diff(F.to_date("last_updated"), F.col("date"))
    return (
        epi.select("location_key", "date", "last_updated", delay.cast("int").alias("delay_days"))
        .where(F.col("delay_days") >= min_days)
    )


def epidemiology_late_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_restatements(load(spark, tables_dir))


EPIDEMIOLOGY_LATE_RESTATEMENTS_SQL = """
SELECT location_key, date, last_updated,
       CAST(date_diff('day', date, CAST(last_updated AS DATE)) AS INTEGER) AS delay_days
FROM epidemiology
WHERE date_diff('day', date, CAST(last_updated AS DATE)) >= 2
"""


# --------------------------------------------------------------------------
# Upsert merge of restated batches
# --------------------------------------------------------------------------

KEY = ["location_key", "date"]


def upsert_batches(spark: SparkSession, epi: DataFrame, target: str, batch_format: str = "yyyy-MM",
                   compact_every: int = 16) -> DataFrame:
    """Keep a lake copy current by merging batches of ``epi`` split by
    ``last_updated`` (``batch_format`` names the batch, e.g. ``yyyy-MM-dd``
    for daily batches) into the versioned table at ``target``.

    Per (location_key, date) the row with the greatest ``last_updated`` wins.
    Each batch is committed as a delta, so a merge writes only its own rows;
    reading resolves the winner per key, and every ``compact_every`` deltas
    the table is compacted into a snapshot.  The ledger makes merging a batch
    again, or rerunning after a stop, a no-op.
    """
    table = VersionedTable(spark, target)

    def batches():
        yield from period_batches(epi.select(*COLUMNS), "last_updated", batch_format)

    def step(current, batch):
        entries = table.ledger()
        last_snapshot = max((i for i, (_, _, k) in enumerate(entries) if k == "snapshot"), default=-1)
        if current is not None and len(entries) - last_snapshot - 1 >= compact_every:
            return "snapshot", latest_by_key(current.unionByName(batch), KEY, ["last_updated"])
        return "delta", batch

    result = apply_batches(table, batches(), step)
    if result is None:
        return epi.select(*COLUMNS).limit(0)
    return latest_by_key(result, KEY, ["last_updated"]).select(*COLUMNS)


def epidemiology_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = workspace(spark, "epidemiology_upsert_merge")
    return upsert_batches(spark, load(spark, tables_dir), target)


EPIDEMIOLOGY_UPSERT_MERGE_SQL = """
SELECT location_key, date, country_code, subregion1_code, new_confirmed, new_deceased,
       new_recovered, new_tested, cumulative_confirmed, cumulative_deceased, cumulative_tested,
       population, last_updated
FROM epidemiology
QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY last_updated DESC) = 1
"""
