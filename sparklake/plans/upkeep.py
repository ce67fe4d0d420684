"""Upkeep of the CSV lake: many small files become few, and customers who ask
for it are erased from every file.

Both jobs cut a file's text into records where it lies, in expressions of one
row, so no text is shuffled to be parsed.  See
:mod:`sparklake.functions.csvtext` for the dialect.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklake.deploy import ship_package
from sparklake.functions.csvtext import csv_line, field_of, first_record, raw_records, record_text, split_fields, strip_bom
from sparklake.functions.uris import uri_bucket
from sparklake.sources.lakefiles import LAKE_ROOT, data_files, read_folder
from sparklake.sources.stores import Store
from sparklake.sources.tables import read_table, workspace

FILE_BYTES = 128 << 20
POINTER = ("_current", "version")


# --------------------------------------------------------------------------
# Compaction
# --------------------------------------------------------------------------

def header_keys(header: Column) -> Column:
    """A header's columns as (name, how often the name occurred so far), which
    tells columns of one name apart."""
    names = F.transform(header, lambda h: F.coalesce(h, F.lit("")))
    return F.transform(names, lambda h, i: F.struct(
        h.alias("name"), F.size(F.filter(F.slice(names, F.lit(1), i + 1), lambda x: x == h)).alias("nth")))


def table_lines(files: DataFrame) -> DataFrame:
    """Every record of every data file as a CSV line under its table's common
    header: the columns of all its files, in order of first appearance."""
    text = strip_bom(F.col("content"))
    data = files.select("path", "table_name", "partition", "content", header_keys(split_fields(first_record(text))).alias("keys")).where(
        first_record(text) != "")
    seen = data.select("table_name", "path", F.posexplode("keys").alias("pos", "key")).groupBy("table_name", "key").agg(
        F.min(F.struct("path", "pos")).alias("first"))
    columns = seen.groupBy("table_name").agg(F.sort_array(F.collect_list(F.struct("first", "key"))).alias("_c")).select(
        "table_name", F.transform("_c", lambda c: c["key"]).alias("columns"))
    placed = data.join(columns, "table_name").select(
        "path", "table_name", "partition", csv_line(F.transform("columns", lambda c: c["name"])).alias("header"),
        F.transform("columns", lambda c: F.array_position("keys", c).cast("int")).alias("slots"), F.size("keys").alias("width"),
        F.posexplode(F.filter(F.transform(raw_records(text), record_text), lambda r: r != "")).alias("pos", "record")
    ).where(F.col("pos") > 0)
    fields = placed.withColumn("fields", F.slice(split_fields(F.col("record")), F.lit(1), F.col("width")))
    line = csv_line(F.transform("slots", lambda p: F.when(p > 0, F.get("fields", p - 1))))
    return fields.select("path", "table_name", "partition", "header", "pos", line.alias("line"))


def assign_files(lines: DataFrame, file_bytes: int) -> DataFrame:
    """Add ``file``, the new file of each line, so that none exceeds
    ``file_bytes`` with its header.

    Lines are cut at equal steps of their running total.  A step leaves room for
    the longest line, which may begin in the step before; a line of over half a
    file gets a file of its own.  The total runs over files first and then
    within each old file, so no task orders a whole table."""
    room = F.lit(file_bytes) - F.octet_length("header") - 1
    sized = lines.withColumn("size", F.octet_length("line") + F.lit(1)).withColumn("alone", F.col("size") * 2 > room)
    shared = F.when(~F.col("alone"), F.col("size").cast("bigint"))
    place = ["table_name", "partition"]
    per_file = sized.groupBy(*place, "path").agg(F.coalesce(F.sum(shared), F.lit(0)).alias("total"), F.max(shared).alias("longest"))
    before = Window.partitionBy(*place).orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "path", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"),
        F.max("longest").over(Window.partitionBy(*place)).alias("longest"))
    end = F.col("offset") + F.sum(shared).over(Window.partitionBy("path").orderBy("pos"))
    step = F.greatest(room - F.col("longest"), F.lit(1))
    return sized.join(offsets, "path").withColumn("file", F.when(
        F.col("alone"), F.concat(F.lit("single-"), F.md5(F.concat_ws("\n", "path", F.col("pos").cast("string"))))
    ).otherwise(F.concat(F.lit("part-"), F.lpad(F.floor((end - 1) / step).cast("string"), 10, "0")))).select(*lines.columns, "file")


def compact_tables(spark: SparkSession, listing: DataFrame, lake: Store, state: str, file_bytes: int = FILE_BYTES,
                   root: str = LAKE_ROOT) -> DataFrame:
    """Rewrite every table of the lake as few CSV files of at most
    ``file_bytes`` and return old and new figures per table and partition.

    New files go to a version folder of ``lake``, under their table and
    partition.  One pointer names the version that readers use
    (:func:`current_listing`); it moves once all files are there, so readers see
    the old files or the new ones.  ``state`` keeps the run's parsed lines."""
    ship_package(spark)
    version, place = f"v-{uuid.uuid4().hex}", ["table_name", "partition"]
    files = data_files(listing, root)
    table_lines(files).write.parquet(f"{state}/{version}/lines")
    lines = spark.read.parquet(f"{state}/{version}/lines")
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("path", "pos", "line"))), lambda r: r["line"])
    content = assign_files(lines, file_bytes).groupBy(*place, "file").agg(F.first("header").alias("header"), ordered.alias("lines")).select(
        *place, "file", F.concat("header", F.lit("\n"), F.array_join("lines", "\n"), F.lit("\n")).alias("content"))

    def write(batches):
        for pdf in batches:
            sizes = []
            for table, partition, file, text in pdf.itertuples(index=False):
                key = "/".join(filter(None, [table, partition, f"{file}.csv"]))
                sizes.append(lake.write_atomic(lake.path(version, key), [text.encode("utf-8")], check=True))
            yield pdf[place].assign(size=pd.Series(sizes, dtype="int64"))

    content.mapInPandas(write, "table_name string, partition string, size long").write.parquet(f"{state}/{version}/written")
    fs, _ = lake.fs()
    fs.create_dir(lake.path(version, "").rstrip("/"), recursive=True)
    lake.write_atomic(lake.path(*POINTER), [version.encode()])
    new = spark.read.parquet(f"{state}/{version}/written").groupBy(*place).agg(
        F.count(F.lit(1)).alias("new_files"), F.sum("size").alias("bytes"), F.max("size").alias("largest_file"))
    old = files.groupBy(*place).agg(F.count(F.lit(1)).alias("old_files")).join(
        lines.groupBy(*place).agg(F.count(F.lit(1)).alias("records")), place, "left")
    return old.join(new, place, "left").select(*place, "old_files", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "new_files", "bytes", "largest_file")])


def current_listing(spark: SparkSession, lake: Store, root: str = LAKE_ROOT) -> DataFrame:
    """The files of the version that readers of a compacted lake use, listed
    under ``root`` like those of the lake itself."""
    version = lake.read(*POINTER).decode()
    files = read_folder(spark, f"{lake.root.rstrip('/')}/{version}")
    return files.withColumn("path", F.concat(F.lit(root), F.substring_index("path", f"/{version}/", -1)))


LAKE_FILE_BYTES = 1 << 16


def compact_lake_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = workspace(spark, "compact_lake_tables")
    listing = read_table(spark, tables_dir, "lake_files")
    return compact_tables(spark, listing, Store(f"{folder}/lake"), f"{folder}/run", LAKE_FILE_BYTES)


# --------------------------------------------------------------------------
# Erasing customers
# --------------------------------------------------------------------------

def once_per_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.  The optimizer copies plain
    columns into the expressions that use them, where a test of every record
    would parse the whole file again; it copies nothing through a generator."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def without_customers(files: DataFrame, erased) -> DataFrame:
    """Files that hold records of erased customers, with the text that is left
    (``content``) and the number of records ``removed``.

    ``erased`` turns a customer id, as text without spaces around it, into a
    condition.  The id is the column ``customer_id``, or ``id`` without one.
    All other characters stay as they are."""
    text = strip_bom(F.col("content"))
    header = F.transform(split_fields(first_record(text)), lambda h: F.coalesce(h, F.lit("")))

    def name(columns: Column) -> Column:
        return F.when(F.array_contains(columns, "customer_id"), F.lit("customer_id")).otherwise(F.lit("id"))

    raw = raw_records(text)
    first = F.array_position(F.transform(raw, lambda r: record_text(r) != ""), F.lit(True))
    parsed = once_per_row(files, header=header, raw=raw, column=name(header), first=first)

    def goes(raw: Column, i: Column) -> Column:
        fields = split_fields(record_text(raw))
        customer = F.when(F.col("column") == "id", field_of(F.col("header"), fields, "id")).otherwise(
            field_of(F.col("header"), fields, "customer_id"))
        return (i >= F.col("first")) & F.coalesce(erased(F.trim(customer)), F.lit(False))

    kept = once_per_row(parsed, kept=F.filter("raw", lambda r, i: ~goes(r, i)))
    mark = F.when(F.col("content").startswith("\ufeff"), F.lit("\ufeff")).otherwise(F.lit(""))
    return kept.where(F.size("kept") < F.size("raw")).select(
        *[c for c in files.columns if c != "content"], (F.size("raw") - F.size("kept")).cast("bigint").alias("removed"),
        F.concat(mark, F.array_join("kept", "")).alias("content"))


def erase_customers(spark: SparkSession, listing: DataFrame, lake: Store, state: str, erased, root: str = LAKE_ROOT) -> DataFrame:
    """Erase customers from all CSV files under ``root``, hidden ones too, and
    return a row per file that changed.  A changed file replaces the old one in
    ``lake`` in one step; the others are not touched.  A stopped run can be
    repeated: files already written lose nothing more."""
    ship_package(spark)
    run = f"{state}/erased-{uuid.uuid4().hex}"
    files = listing.where(F.col("path").startswith(root) & F.col("path").endswith(".csv")).select("file_id", "path", "content")
    changed = without_customers(files, erased).select(
        "file_id", "path", "removed", uri_bucket(F.col("path")).alias("bucket"),
        F.regexp_extract("path", r"^.*?://[^/]*/(.*)$", 1).alias("key"), F.md5("content").alias("md5"), "content")

    def write(batches):
        for pdf in batches:
            sizes = [lake.write_atomic(lake.path(b, k), [c.encode("utf-8")], check=True)
                     for b, k, c in zip(pdf["bucket"], pdf["key"], pdf["content"])]
            yield pdf[["file_id", "path", "removed", "md5"]].assign(size=pd.Series(sizes, dtype="int64"))

    changed.mapInPandas(write, "file_id long, path string, removed long, md5 string, size long").write.parquet(run)
    return spark.read.parquet(run).select("file_id", "path", "removed", "size", "md5")
