"""SQL over aliased frames and saved queries run against the catalog.

``sql_over`` binds frames to aliases and runs caller-given SQL, the way the
ingest job filters its source.  ``run_saved_query`` runs one stored query in
its catalog database, saves the result as CSV under
``<output>/<name>/<run_id>`` and restores the current database; a failing
query reports ``FAILED`` without stopping the others.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparklake.plans import epidemiology, lake
from sparklake.sources.csvio import scan_csv, write_csv
from sparklake.sources.tables import read_table, workspace

RESULT_SCHEMA = "query_id bigint, name string, status string, result_rows bigint"


def sql_over(spark: SparkSession, query: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Bind each frame to its alias (replacing any earlier view of that name)
    and run ``query``; the plan stays lazy."""
    for alias, frame in frames.items():
        frame.createOrReplaceTempView(alias)
    return spark.sql(query)


def record_count(df: DataFrame) -> DataFrame:
    """Rows of a table as one ``record_count`` row (a partial count per task,
    then one final sum)."""
    return df.agg(F.count(F.lit(1)).alias("record_count"))


def clean_sql(text: str) -> str:
    """Saved text without the trailing semicolon and blanks."""
    return re.sub(r"[\s;]+$", "", text)


def run_saved_query(spark: SparkSession, name: str, database: str, query_text: str, output_root: str,
                    run_id: str) -> tuple[str, int | None, str]:
    """Run one saved query in its database and save its result.

    Returns ``(status, rows_written, result_path)``.  The row count comes from
    an observation on the write itself, so the result is computed once.
    """
    out = f"{output_root.rstrip('/')}/{name}/{run_id}"
    previous = spark.catalog.currentDatabase()
    try:
        spark.catalog.setCurrentDatabase(lake.catalog_name(database))
        result = spark.sql(clean_sql(query_text))
        seen = Observation(f"rows_{re.sub(r'[^A-Za-z0-9_]', '_', name)}")
        write_csv(result.observe(seen, F.count(F.lit(1)).alias("rows")), out, mode="overwrite")
        return "SUCCEEDED", int(seen.get["rows"]), out
    except (PySparkException, Py4JJavaError):
        # Unknown database or table, bad syntax, or a failure while running:
        # this query fails, the others still run.
        return "FAILED", None, out
    finally:
        spark.catalog.setCurrentDatabase(previous)


def run_all(spark: SparkSession, saved: DataFrame, output_root: str, run_id: str) -> DataFrame:
    """Run every saved query; one row per query with its outcome.  The saved
    queries are a small catalog, so they are listed on the driver and each
    one runs as its own distributed job."""
    outcomes = []
    for q in saved.orderBy("query_id").collect():
        status, rows, _ = run_saved_query(spark, q.name, q.database_name, q.query_text, output_root, run_id)
        outcomes.append((q.query_id, q.name, status, rows))
    return spark.createDataFrame(outcomes, RESULT_SCHEMA)


def crawled(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Crawl the lake into its catalog database; returns the job's folder."""
    folder = workspace(spark, job)
    lake.LakeCrawler(spark, f"{folder}/crawl").crawl(lake.lake_listing(spark, tables_dir), "crawl-1")
    return folder


def run_saved_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = crawled(spark, tables_dir, "run_saved_queries")
    saved = read_table(spark, tables_dir, "saved_queries")
    return run_all(spark, saved, f"{folder}/results", "run-1")


RECORD_COUNT_QUERY = "dlh-customer-record-count"


def customer_record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project's saved count query run by name against the crawled
    customer table, read back from its saved CSV result."""
    folder = crawled(spark, tables_dir, "customer_record_count")
    saved = read_table(spark, tables_dir, "saved_queries").where(F.col("name") == RECORD_COUNT_QUERY).collect()
    if not saved:
        raise ValueError(f"no saved query named {RECORD_COUNT_QUERY}")
    q = saved[0]
    status, _, out = run_saved_query(spark, q.name, q.database_name, q.query_text, f"{folder}/results", "run-1")
    if status != "SUCCEEDED":
        raise RuntimeError(f"saved query {q.name} failed")
    result = scan_csv(spark, out, multiline=False)
    return result.select(F.col(f"`{result.columns[0]}`").cast("bigint").alias("record_count"))


# Binds the warehouse table and the lake's customer table to their own
# aliases and summarises both in one statement.
ALIASES_QUERY = """
SELECT 'epidemiology' AS source, country_code AS code, count(*) AS n
FROM epi GROUP BY country_code
UNION ALL
SELECT 'customer' AS source, citizenship AS code, count(*) AS n
FROM cust GROUP BY citizenship
"""


def sql_over_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = lake.lake_listing(spark, tables_dir)
    frames = {"epi": epidemiology.load(spark, tables_dir), "cust": lake.scan_customers(files)}
    return sql_over(spark, ALIASES_QUERY, frames)
