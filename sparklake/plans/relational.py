"""Discovery of the relational database's tables from its column catalog.

The crawler pattern ``app2db/%`` names one database and every table in it.
Discovery describes each table for a parallel scan: its columns in ordinal
order and the primary key that splits the scan into ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.sources.jdbc import catalog_table_name, matching_columns, spark_type
from sparklake.sources.tables import read_table

DATABASE = "app2db"


def discover_tables(columns: DataFrame, database: str = DATABASE) -> DataFrame:
    cols = matching_columns(columns, database)
    ordered = F.sort_array(F.collect_list(F.struct("ordinal_position", "column_name")))
    keys = F.sort_array(
        F.collect_list(F.when(F.col("column_key") == "PRI", F.struct("ordinal_position", "column_name")))
    )
    return (
        cols.groupBy("table_schema", "table_name")
        .agg(F.count(F.lit(1)).cast("int").alias("column_count"), ordered.alias("_c"), keys.alias("_k"))
        .select(
            "table_schema", "table_name",
            catalog_table_name(database, F.col("table_name")).alias("catalog_name"),
            "column_count",
            F.transform("_c", lambda x: x["column_name"]).alias("columns"),
            F.transform("_k", lambda x: x["column_name"]).alias("primary_key"),
        )
    )


def jdbc_table_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discover_tables(read_table(spark, tables_dir, "db_columns"))


JDBC_TABLE_DISCOVERY_SQL = """
SELECT table_schema, table_name, lower('app2db_' || table_name) AS catalog_name,
       CAST(count(*) AS INTEGER) AS column_count,
       list(column_name ORDER BY ordinal_position) AS columns,
       coalesce(list(column_name ORDER BY ordinal_position) FILTER (WHERE column_key = 'PRI'), []) AS primary_key
FROM db_columns
WHERE table_schema = 'app2db'
GROUP BY table_schema, table_name
"""


def scan_schema(columns: DataFrame, database: str = DATABASE) -> DataFrame:
    """Spark type and nullability a JDBC scan gives each column."""
    return matching_columns(columns, database).select(
        "table_name", "column_name", "ordinal_position",
        spark_type(F.col("data_type")).alias("spark_type"),
        (F.col("is_nullable") == "YES").alias("nullable"),
    )


def jdbc_spark_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_schema(read_table(spark, tables_dir, "db_columns"))


JDBC_SPARK_SCHEMA_SQL = """
SELECT table_name, column_name, ordinal_position,
       CASE lower(data_type)
         WHEN 'bigint' THEN 'bigint' WHEN 'int' THEN 'int' WHEN 'tinyint' THEN 'tinyint'
         WHEN 'varchar' THEN 'string' WHEN 'text' THEN 'string' WHEN 'json' THEN 'string'
         WHEN 'datetime' THEN 'timestamp' WHEN 'date' THEN 'date' WHEN 'decimal' THEN 'decimal(10,0)'
         ELSE 'string' END AS spark_type,
       is_nullable = 'YES' AS nullable
FROM db_columns
WHERE table_schema = 'app2db'
"""
