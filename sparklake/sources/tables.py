"""Named Parquet tables in one folder, and the workspace for job state."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def once_per(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key, for tables delivered at least once.

    Rows repeating a key are identical copies, so any one of them represents
    the record.  Prefer :func:`distinct_rows` when a job uses only some
    columns: ``dropDuplicates`` keeps every column through a sort-based
    aggregate.
    """
    return df.dropDuplicates(list(keys))


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """One row per record of a table whose repeated rows are identical
    copies, keeping only ``columns`` (which must include the record's key).

    Projecting first and then ``distinct`` plans a hash aggregate on the
    projected columns, partial before the shuffle, so copies are removed
    map-side and only the columns the job reads are exchanged.
    """
    return df.select(*columns).distinct()


def workspace(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint
    directory the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their state, staged files and outputs there, so every executor
    and a restarted driver see the same files.  ``run_id`` names the run; a
    rerun with the same id resumes in the same folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job state")
    run = run_id or uuid.uuid4().hex
    return os.path.join(str(root).rstrip("/"), "sparklake", name, run)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves
    it (local, HDFS or an object store alike)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, in order; none when it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return sorted(f.getPath().getName() for f in found if f.isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as Spark's file listings write it, with its scheme."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate data that the calling job wrote in
    this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
