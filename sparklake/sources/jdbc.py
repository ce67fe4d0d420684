"""Relational sources read through Spark's JDBC data source.

A crawler pattern ``<database>/%`` selects every table of one database from
the server's column catalog (``information_schema.columns``).  Each matching
table is then read as a parallel scan split into ranges of its primary key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# MySQL column types and the Spark type the MySQL JDBC dialect reads them as;
# any other type reads as string.
MYSQL_TO_SPARK = {
    "bigint": "bigint",
    "int": "int",
    "tinyint": "tinyint",
    "varchar": "string",
    "text": "string",
    "json": "string",
    "datetime": "timestamp",
    "date": "date",
    "decimal": "decimal(10,0)",
}


def spark_type(data_type: Column) -> Column:
    lowered = F.lower(data_type)
    expr = F.lit("string")
    for mysql, spark in reversed(list(MYSQL_TO_SPARK.items())):
        expr = F.when(lowered == mysql, spark).otherwise(expr)
    return expr


def matching_columns(columns: DataFrame, database: str) -> DataFrame:
    """Rows of the column catalog for pattern ``<database>/%``: the schema
    name must equal ``database`` exactly; any table name matches."""
    return columns.where(F.col("table_schema") == F.lit(database))


def catalog_table_name(database: str, table: Column) -> Column:
    return F.lower(F.concat(F.lit(f"{database}_"), table))


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int = 1,
    properties: dict | None = None,
) -> DataFrame:
    """Read one relational table; with a numeric key column and its bounds
    the read is split into ``partitions`` key ranges read in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and lower_bound is not None and upper_bound is not None and partitions > 1:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


NUMERIC_KEY_TYPES = ("bigint", "int", "tinyint", "smallint", "mediumint")


def scan_jdbc(spark: SparkSession, url: str, database: str, partitions: int = 8,
              properties: dict | None = None) -> dict[str, DataFrame]:
    """Every table of ``database`` (crawler pattern ``<database>/%``) as a
    lazy JDBC scan, keyed by its catalog name ``<database>_<table>``.

    Tables come from the server's ``information_schema.columns``; a table
    whose first primary-key column is an integer is read in ``partitions``
    ranges of that key, with bounds asked of the server in one small query
    per table.  Other tables are read in one range.
    """
    def read(table: str) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
        for k, v in (properties or {}).items():
            reader = reader.option(k, v)
        return reader.load()

    columns = matching_columns(read("information_schema.columns"), database).select(
        "table_name", "column_name", "ordinal_position", "data_type", "column_key"
    )
    keys = (
        columns.where(F.col("column_key") == "PRI")
        .groupBy("table_name")
        .agg(F.min(F.struct("ordinal_position", "column_name", "data_type")).alias("k"))
    )
    tables = columns.select("table_name").distinct().join(keys, "table_name", "left").collect()
    scans = {}
    for t in tables:
        name = f"{database}_{t.table_name}".lower()
        qualified = f"`{database}`.`{t.table_name}`"
        key = t.k
        if key is not None and key.data_type.lower() in NUMERIC_KEY_TYPES and partitions > 1:
            bounds = read(f"(SELECT MIN(`{key.column_name}`) AS lo, MAX(`{key.column_name}`) AS hi FROM {qualified}) b").first()
            if bounds is not None and bounds.lo is not None:
                scans[name] = jdbc_scan(spark, url, qualified, key.column_name, int(bounds.lo), int(bounds.hi),
                                        partitions, properties)
                continue
        scans[name] = jdbc_scan(spark, url, qualified, properties=properties)
    return scans
