"""The lake's file listing: which files are data, which table and partition
each belongs to.

A listing has one row per file with ``path``, ``size``, ``modified_at`` and
``content``; it can come from ``spark.read.format("binaryFile")`` over the
lake folder (with ``content`` decoded as UTF-8) or from a captured table of
file contents.  Below the root, any path segment starting with ``_`` or ``.``
marks a hidden file (job markers, checksum files, ``_temporary`` leftovers);
data files are the other files named ``*.csv``.  The first segment below the
root names the table and ``key=value`` segments after it are partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAKE_ROOT = "s3://dlh-hub-data/data/synth/mdm/"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A listing of a real lake folder, in the same shape as a captured one."""
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return raw.select(
        F.col("path"), F.col("length").alias("size"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.decode("content", "UTF-8").alias("content"),
    )


def classify(files: DataFrame, root: str = LAKE_ROOT) -> DataFrame:
    """Add ``table_name``, ``partition`` (``k=v`` segments joined by ``/``),
    ``partition_keys``, ``partition_values`` and ``is_data`` to each file
    under ``root``; files outside it are dropped."""
    under = files.where(F.col("path").startswith(root))
    segs = F.split(F.substring(F.col("path"), len(root) + 1, 1 << 30), "/", -1)
    with_segs = under.withColumn("_segs", segs)
    middle = F.slice(F.col("_segs"), 2, F.greatest(F.size("_segs") - 2, F.lit(0)))
    parts = F.filter(middle, lambda s: s.contains("="))
    hidden = F.exists("_segs", lambda s: s.startswith("_") | s.startswith("."))
    is_data = ~hidden & F.col("path").endswith(".csv") & (F.size("_segs") >= 2)
    return with_segs.select(
        *files.columns,
        F.try_element_at("_segs", F.lit(1)).alias("table_name"),
        F.array_join(parts, "/").alias("partition"),
        F.transform(parts, lambda s: F.substring_index(s, "=", 1)).alias("partition_keys"),
        F.transform(parts, lambda s: F.regexp_extract(s, r"^[^=]*=(.*)$", 1)).alias("partition_values"),
        is_data.alias("is_data"),
    )


def data_files(files: DataFrame, root: str = LAKE_ROOT) -> DataFrame:
    return classify(files, root).where(F.col("is_data"))
