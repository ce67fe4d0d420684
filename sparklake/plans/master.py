"""The customer master, from generated records to a queried lake table.

Each publication writes the customers as CSV files whose names and bytes depend
on the records alone.  Files that the lake already holds with the same MD5 are
left alone, so publishing equal data again touches nothing, and the crawl that
follows parses only what changed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.deploy import ship_package
from sparklake.plans import lake, saved, synth
from sparklake.sources.csvio import scan_csv, write_csv
from sparklake.sources.lakefiles import read_folder
from sparklake.sources.stores import Store
from sparklake.sources.tables import path_exists, qualified, read_table, workspace

TABLE = "customer"
FILE_ROWS = 50_000
COUNT_QUERY = "SELECT COUNT(*) FROM customer;"


def listed(spark: SparkSession, folder: str) -> DataFrame:
    """``name`` and ``md5`` of the files in a folder that may not exist yet."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "name string, md5 string")
    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.regexp_extract("path", r"[^/]*$", 0).alias("name"), F.md5("content").alias("md5"))


def publish_files(spark: SparkSession, staged: str, lake_root: str, table: str) -> int:
    """Publish the CSV files that Spark wrote to ``staged`` into the table's
    folder and return how many were new or changed.

    The file of task 3 is always ``part-00003.csv``.  Names that the lake holds
    but the staged data no longer fills get a file with only the header, so no
    record of an earlier publication stays.
    """
    ship_package(spark)
    name = F.concat(F.lit("part-"), F.regexp_extract("path", r"/part-(\d+)-[^/]*$", 1), F.lit(".csv"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*.csv").load(staged).select(name.alias("name"), "content", F.md5("content").alias("md5"))
    held = listed(spark, f"{lake_root}/{table}")
    header = files.orderBy("name").select(F.regexp_extract(F.decode("content", "UTF-8"), r"^[^\n]*\n?", 0).cast("binary").alias("content")).limit(1)
    unfilled = held.join(files.select("name"), "name", "left_anti").select("name").crossJoin(F.broadcast(header)).withColumn("md5", F.md5("content"))
    changed = files.unionByName(unfilled).join(held, ["name", "md5"], "left_anti")
    store = Store(lake_root)

    def write(batches):
        for pdf in batches:
            for file, content in zip(pdf["name"], pdf["content"]):
                store.write_atomic(store.path(table, file), [bytes(content)], check=True)
            yield pd.DataFrame({"n": [len(pdf)]})

    return changed.select("name", "content").mapInPandas(write, "n long").agg(F.sum("n")).first()[0] or 0


class CustomerMaster:
    """Publishes customers into a lake folder of its own below ``folder``,
    crawls the lake and runs the saved count query on the registered table."""

    def __init__(self, spark: SparkSession, folder: str, database: str = lake.CATALOG_DATABASE):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.lake_root = qualified(spark, f"{self.folder}/lake")
        self.crawler = lake.LakeCrawler(spark, f"{self.folder}/crawl", database, f"{self.lake_root}/")

    def run(self, customers: DataFrame, run_id: str) -> tuple[int, bool]:
        """Publish ``customers``; returns the record count that the query saved
        and whether any file was published."""
        staged = f"{self.folder}/staged/{run_id}"
        write_csv(customers, staged, mode="overwrite", null_marker="")
        published = publish_files(self.spark, staged, self.lake_root, TABLE)
        self.crawler.crawl(read_folder(self.spark, self.lake_root), run_id, complete=True)
        status, _, out = saved.run_saved_query(self.spark, "customer-count", self.crawler.database, COUNT_QUERY, f"{self.folder}/results", run_id)
        if status != "SUCCEEDED":
            raise RuntimeError("the count query failed on the crawled customer table")
        return int(scan_csv(self.spark, out, multiline=False).first()[0]), published > 0


RUN_SEEDS = (42, 42, 43)


def publish_customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three publications of as many customers as the warehouse has: the first,
    the same again, and one with other customers."""
    n = read_table(spark, tables_dir, "customer").count()
    master = CustomerMaster(spark, workspace(spark, "customer_master"))
    rows = []
    for run, seed in enumerate(RUN_SEEDS, 1):
        customers = synth.generate_customers(spark, n, seed, synth.AS_OF, partitions=max(1, -(-n // FILE_ROWS)))
        rows.append((run, *master.run(customers, f"run-{run}")))
    return spark.createDataFrame(rows, "run int, record_count bigint, published boolean")
