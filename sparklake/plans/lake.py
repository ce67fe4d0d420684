"""Discovery, typing, crawling and scanning of the CSV lake.

The lake folder holds one folder per table, optionally split into
``key=value`` partition folders, with CSV files whose headers may differ in
order, columns and types.  The jobs here group files into tables, infer
column types across files, read a table as one frame matched by column name,
keep a registry of crawled files and partitions, register each table in a
catalog database and read the master-data tables with validation.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklake.functions.csvtext import field_of, file_records
from sparklake.functions.times import ntz
from sparklake.operators.merge import VersionedTable, latest_by_key
from sparklake.sources.lakefiles import LAKE_ROOT, classify, data_files
from sparklake.sources.tables import path_exists, read_table, remove_folder, workspace

CATALOG_DATABASE = "dlh-s3-mdm-catalog-db"
FILE_CARRY = ("table_name", "partition", "partition_keys", "partition_values")


def lake_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_files")


def catalog_name(name: str) -> str:
    """Catalogs accept only letters, digits and underscores in the names of
    databases and tables; other characters become underscores."""
    return re.sub(r"[^A-Za-z0-9_]", "_", name)


# --------------------------------------------------------------------------
# Tables by folder
# --------------------------------------------------------------------------

def discover_tables(files: DataFrame, root: str = LAKE_ROOT) -> DataFrame:
    data = classify(files, root).where(F.col("is_data"))
    return data.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("size").cast("bigint").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    ).select(
        "table_name", F.concat(F.lit(root), F.col("table_name"), F.lit("/")).alias("location"),
        "file_count", "total_bytes", "last_modified",
    )


def discover_lake_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discover_tables(lake_listing(spark, tables_dir))


DISCOVER_LAKE_TABLES_SQL = """
WITH f AS (
  SELECT *, string_split(substr(path, length('s3://dlh-hub-data/data/synth/mdm/') + 1), '/') AS segs
  FROM lake_files WHERE starts_with(path, 's3://dlh-hub-data/data/synth/mdm/')
)
SELECT segs[1] AS table_name, 's3://dlh-hub-data/data/synth/mdm/' || segs[1] || '/' AS location,
       CAST(count(*) AS BIGINT) AS file_count, CAST(sum(size) AS BIGINT) AS total_bytes,
       max(modified_at) AS last_modified
FROM f
WHERE ends_with(path, '.csv') AND len(segs) >= 2
  AND NOT list_bool_or(list_transform(segs, lambda s: starts_with(s, '_') OR starts_with(s, '.')))
GROUP BY 1
"""


# --------------------------------------------------------------------------
# Records of data files
# --------------------------------------------------------------------------

def lake_records(files: DataFrame, root: str = LAKE_ROOT, tables: Sequence[str] | None = None) -> DataFrame:
    """Every CSV record of every data file (headers flagged), with the file's
    table and partition columns.  ``tables`` limits the read to some tables;
    the filter applies to the listing, before any content is parsed."""
    data = classify(files, root).where(F.col("is_data"))
    if tables is not None:
        data = data.where(F.col("table_name").isin(*tables))
    return file_records(data, carry=FILE_CARRY)


def file_stats(files: DataFrame, root: str = LAKE_ROOT) -> DataFrame:
    """One row per data file: its header and number of data records.  Empty
    files have an empty header and no records."""
    data = classify(files, root).where(F.col("is_data"))
    recs = file_records(data.select("path", "content"))
    stats = recs.groupBy("path").agg(
        F.count_if(~F.col("is_header")).alias("data_rows"),
        F.first(F.col("header"), ignorenulls=True).alias("header"),
    )
    return data.drop("content").join(stats, "path", "left").select(
        "path", "size", "modified_at", *FILE_CARRY,
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce(F.col("header"), F.array().cast("array<string>")).alias("header"),
    )


# --------------------------------------------------------------------------
# Partitions
# --------------------------------------------------------------------------

def partitions_of(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("partition") != "").groupBy("table_name", "partition").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("data_rows").cast("bigint").alias("data_rows"),
    )


def discover_lake_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partitions_of(file_stats(lake_listing(spark, tables_dir)))


# --------------------------------------------------------------------------
# Type inference
# --------------------------------------------------------------------------

TYPE_ORDER = ("boolean", "bigint", "double", "date", "timestamp", "string")


def fits(value: Column) -> dict[str, Column]:
    """Whether a non-null text value fits each candidate type."""
    return {
        "boolean": F.lower(value).isin("true", "false"),
        "bigint": value.rlike(r"^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$") & value.try_cast("double").isNotNull(),
        "date": value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(value, "yyyy-MM-dd").isNotNull(),
        "timestamp": value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$")
        & value.try_cast("timestamp_ntz").isNotNull(),
    }


def typed(value: Column, data_type: str) -> Column:
    """Text value converted to an inferred type (every value fits it)."""
    if data_type == "boolean":
        return F.lower(value) == "true"
    if data_type == "bigint":
        return value.try_cast("bigint")
    if data_type == "double":
        return value.try_cast("double")
    if data_type == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    if data_type == "timestamp":
        return value.try_cast("timestamp_ntz")
    return value


def field_values(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot records to (table_name, *keep, column_name, value).  Header
    records contribute their names with null values, so columns of files
    without data still appear."""
    return records.select(
        "table_name", *keep,
        F.posexplode("header").alias("pos", "column_name"),
        "fields", "is_header",
    ).select(
        "table_name", *keep, "column_name",
        F.when(~F.col("is_header") & (F.col("pos") < F.size("fields")),
               F.try_element_at("fields", (F.col("pos") + 1).cast("int"))).alias("value"),
    )


def path_values(files: DataFrame) -> DataFrame:
    """(table_name, column_name, value) of the partition folders each file
    lies in; files without records count too."""
    pairs = F.arrays_zip(F.col("partition_keys").alias("k"), F.col("partition_values").alias("v"))
    return files.select("table_name", F.explode(pairs).alias("kv")).select(
        "table_name", F.col("kv.k").alias("column_name"), F.col("kv.v").alias("value"))


def type_tests(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: non-null count and, per candidate type, whether every
    non-null value fits.  ``bool_and`` aggregates partially before the
    shuffle, so only one row per column and task is exchanged."""
    tests = fits(F.col("value"))
    return values.groupBy(*keys).agg(
        F.count("value").alias("n"),
        *[F.bool_and(F.coalesce(tests[t], F.lit(True)) | F.col("value").isNull()).alias(t) for t in TYPE_ORDER[:-1]],
    )


def choose_type(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    choice = F.lit("string")
    for t in reversed(TYPE_ORDER[:-1]):
        choice = F.when(F.col(t), F.lit(t)).otherwise(choice)
    return stats.select(*keys, F.when(F.col("n") > 0, choice).otherwise(F.lit("string")).alias("data_type"))


def infer_types(records: DataFrame, files: DataFrame) -> DataFrame:
    """One row per table and column (header names, then partition keys) with
    the first type in ``TYPE_ORDER`` that every non-null value fits."""
    keys = ["table_name", "column_name"]
    return choose_type(type_tests(field_values(records).unionByName(path_values(files)), keys), keys)


STATS_FIELDS = ["column_name", "n", *TYPE_ORDER[:-1]]
COLUMN_STATS_TYPE = (
    "array<struct<column_name:string,n:bigint,boolean:boolean,bigint:boolean,double:boolean,"
    "date:boolean,timestamp:boolean>>"
)


def file_type_stats(records: DataFrame) -> DataFrame:
    """Per file: its columns' type tests, to combine into table types later
    without reading the file again."""
    per_column = type_tests(field_values(records, keep=("path", "modified_at")),
                            ["table_name", "path", "modified_at", "column_name"])
    return per_column.groupBy("path", "modified_at").agg(
        F.collect_list(F.struct(*STATS_FIELDS)).alias("column_stats")
    )


def types_from_stats(registry: DataFrame) -> DataFrame:
    """Table column types from per-file type tests and partition folders:
    counts add up and a type fits the table when it fits every file."""
    exploded = registry.select("table_name", F.explode("column_stats").alias("s")).select("table_name", "s.*")
    keys = ["table_name", "column_name"]
    combined = exploded.unionByName(type_tests(path_values(registry), keys)).groupBy(*keys).agg(
        F.sum("n").alias("n"), *[F.bool_and(t).alias(t) for t in TYPE_ORDER[:-1]]
    )
    return choose_type(combined, keys)


def infer_lake_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = lake_listing(spark, tables_dir)
    return infer_types(lake_records(files), data_files(files))


def column_order(stats: DataFrame) -> DataFrame:
    """Per table: header names in order of first appearance (files in binary
    path order) and partition keys in path order."""
    cols = stats.select("table_name", "path", F.posexplode("header").alias("pos", "name"))
    first = cols.groupBy("table_name", "name").agg(F.min(F.struct("path", "pos")).alias("at"))
    columns = first.groupBy("table_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("at", "name"))), lambda x: x["name"]).alias("columns")
    )
    keys = stats.select("table_name", "path", F.posexplode("partition_keys").alias("pos", "name"))
    kfirst = keys.groupBy("table_name", "name").agg(F.min(F.struct("pos", "path")).alias("at"))
    pkeys = kfirst.groupBy("table_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("at", "name"))), lambda x: x["name"]).alias("partition_keys")
    )
    return columns.join(pkeys, "table_name", "full_outer").select(
        "table_name",
        F.coalesce("columns", F.array().cast("array<string>")).alias("columns"),
        F.coalesce("partition_keys", F.array().cast("array<string>")).alias("partition_keys"),
    )


# --------------------------------------------------------------------------
# One table matched by column name
# --------------------------------------------------------------------------

def column_of(name: str, data_type: str) -> Column:
    """A record's typed value under header column or partition key ``name``."""
    from_path = F.when(
        F.array_contains("partition_keys", name),
        F.try_element_at("partition_values", F.greatest(F.array_position("partition_keys", name), F.lit(1)).cast("int")),
    )
    return typed(F.coalesce(field_of(F.col("header"), F.col("fields"), name), from_path), data_type)


def combine(records: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Data records as typed columns, matched to header names (partition
    columns from the path); absent columns and empty or missing fields are
    null and fields beyond the header are dropped."""
    data = records.where(~F.col("is_header"))
    return data.select("path", "line", *[column_of(n, t).alias(n) for n, t in schema])


CUSTOMER_COLUMNS = {
    "id": "string", "first_name": "string", "last_name": "string", "dob": "timestamp", "citizenship": "string",
    "marital_status": "string", "email_opt_in": "boolean",
}


def combine_customer_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of all customer files under one known schema; ids are text,
    so leading zeros stay."""
    recs = lake_records(lake_listing(spark, tables_dir), tables=["customer"])
    return combine(recs, list(CUSTOMER_COLUMNS.items()))


# --------------------------------------------------------------------------
# Master-data customer scan with quarantine
# --------------------------------------------------------------------------

MASTER_COLUMNS = ["id", "first_name", "last_name", "dob", "citizenship", "marital_status"]


def check_customers(records: DataFrame) -> DataFrame:
    """Customer records with the master-data checks applied: ``reason`` is
    null for a valid record, else the first failing test."""
    data = records.where(~F.col("is_header"))
    get = {c: field_of(F.col("header"), F.col("fields"), c) for c in MASTER_COLUMNS}
    dob_text = get["dob"]
    dob_ok = dob_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$")
    dob = F.when(dob_ok, F.try_to_date(F.substring(dob_text, 1, 10), "yyyy-MM-dd"))
    id_ok = get["id"].rlike(r"^[+-]?[0-9]+$") & get["id"].try_cast("bigint").isNotNull()
    reason = (
        F.when(F.size("fields") != F.size("header"), "field_count")
        .when(~F.coalesce(id_ok, F.lit(False)), "bad_id")
        .when(dob.isNull(), "bad_dob")
    )
    return data.select(
        "path", "line",
        get["id"].try_cast("bigint").alias("id"),
        get["first_name"].alias("first_name"), get["last_name"].alias("last_name"),
        dob.alias("dob"),
        get["citizenship"].alias("citizenship"), get["marital_status"].alias("marital_status"),
        reason.alias("reason"),
    )


def scan_customers(files: DataFrame, quarantine_path: str | None = None, root: str = LAKE_ROOT) -> DataFrame:
    """Valid master-data customer records.  When ``quarantine_path`` is given
    the rejected records (path, line, reason) are written there first."""
    checked = check_customers(lake_records(files, root, tables=["customer"]))
    if quarantine_path:
        checked.where(F.col("reason").isNotNull()).select("path", "line", "reason").write.mode("overwrite").parquet(quarantine_path)
    return checked.where(F.col("reason").isNull()).drop("reason")


def customer_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    quarantine = workspace(spark, "customer_quarantine")
    return scan_customers(lake_listing(spark, tables_dir), quarantine)


def customer_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = check_customers(lake_records(lake_listing(spark, tables_dir), tables=["customer"]))
    return checked.where(F.col("reason").isNotNull()).select("path", "line", "reason")


# --------------------------------------------------------------------------
# Customer profile
# --------------------------------------------------------------------------

AS_OF = dt.date(2026, 1, 1)


def age_years(dob: Column, as_of: dt.date) -> Column:
    before_birthday = (F.month(dob) > as_of.month) | ((F.month(dob) == as_of.month) & (F.dayofmonth(dob) > as_of.day))
    return F.lit(as_of.year) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    return (
        F.when(age >= 65, "65+").when(age >= 45, "45-64").when(age >= 30, "30-44").when(age >= 18, "18-29")
    )


def profile(customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Counts and shares of valid customers by citizenship, marital status
    and age band, to compare with the generator's distributions."""
    dims = F.array(
        F.struct(F.lit("citizenship").alias("dimension"), F.col("citizenship").alias("value")),
        F.struct(F.lit("marital_status").alias("dimension"), F.col("marital_status").alias("value")),
        F.struct(F.lit("age_band").alias("dimension"), age_band(age_years(F.col("dob"), as_of)).alias("value")),
    )
    counts = customers.select(F.explode(dims).alias("d")).groupBy("d.dimension", "d.value").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("dimension"))
    return counts.select("dimension", "value", "n", (F.col("n") / total).alias("share"))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile(scan_customers(lake_listing(spark, tables_dir)))


# --------------------------------------------------------------------------
# Account partitions in a date range
# --------------------------------------------------------------------------

ACCOUNT_TYPES = [("account_id", "bigint"), ("customer_id", "bigint"), ("opened_on", "date"), ("balance", "double"), ("status", "string")]


def scan_account_range(files: DataFrame, first: dt.date = dt.date.min, last: dt.date = dt.date.max,
                       root: str = LAKE_ROOT) -> DataFrame:
    """Records of the ``account`` partitions whose ``load_date`` lies in
    [first, last].  The range is applied to the file paths before any content
    is read: a string range on ``path`` reaches the Parquet scan of the
    listing, then the exact date test keeps the partitions in range."""
    prefix = f"{root}account/load_date="
    upper = f"{prefix}{last.isoformat()}0"  # sorts after everything in the last day's folder
    pruned = files.where((F.col("path") >= f"{prefix}{first.isoformat()}") & (F.col("path") < upper))
    data = classify(pruned, root).where(F.col("is_data") & (F.col("table_name") == "account"))
    load_date = F.try_to_date(
        F.try_element_at("partition_values", F.greatest(F.array_position("partition_keys", "load_date"), F.lit(1)).cast("int")),
        "yyyy-MM-dd",
    )
    in_range = data.withColumn("load_date", load_date).where(F.col("load_date").between(*[F.lit(d.isoformat()).cast("date") for d in (first, last)]))
    recs = file_records(in_range, carry=("load_date",)).where(~F.col("is_header"))
    tests = {}
    values = {}
    for name, t in ACCOUNT_TYPES:
        v = field_of(F.col("header"), F.col("fields"), name)
        values[name] = typed(v, t) if t != "double" else v.try_cast("double")
        if t == "string":
            tests[name] = F.lit(True)
        elif t == "double":
            tests[name] = v.isNull() | fits(v)["double"]
        else:
            tests[name] = v.isNull() | fits(v)[t]
    ok = F.size("fields") == F.size("header")
    for t in tests.values():
        ok = ok & F.coalesce(t, F.lit(False))
    return recs.where(ok).select("path", "line", "load_date", *[values[n].alias(n) for n, _ in ACCOUNT_TYPES])


def account_partition_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_account_range(lake_listing(spark, tables_dir), dt.date(2026, 3, 1), dt.date(2026, 3, 31))


# --------------------------------------------------------------------------
# Customers with their accounts and addresses
# --------------------------------------------------------------------------

def holdings(customers: DataFrame, accounts: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per customer id found in any input, with its number of records
    in each and the balance of its open accounts.

    The inputs are stacked and counted in one aggregate instead of joined, so
    repeated records never multiply and a customer with very many accounts
    is reduced before the shuffle."""
    def part(df: DataFrame, key: str, **values) -> DataFrame:
        zero = {"customer_records": 0, "accounts": 0, "open_balance": 0.0, "addresses": 0}
        cols = {n: values.get(n, F.lit(v)) for n, v in zero.items()}
        return df.where(F.col(key).isNotNull()).select(
            F.col(key).alias("customer_id"), *[c.cast("double" if n == "open_balance" else "bigint").alias(n) for n, c in cols.items()])

    balance = F.when(F.col("status") == "open", F.col("balance")).otherwise(0.0)
    found = part(customers, "id", customer_records=F.lit(1)).unionByName(
        part(accounts, "customer_id", accounts=F.lit(1), open_balance=F.coalesce(balance, F.lit(0.0)))
    ).unionByName(part(addresses, "customer_id", addresses=F.lit(1)))
    return found.groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in ("customer_records", "accounts", "open_balance", "addresses")])


def customer_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = lake_listing(spark, tables_dir)
    records = lake_records(files, tables=["customer_address"]).where(
        ~F.col("is_header") & (F.size("fields") == F.size("header")))
    customer = field_of(F.col("header"), F.col("fields"), "customer_id")
    addresses = records.select(F.when(fits(customer)["bigint"], customer.try_cast("bigint")).alias("customer_id"))
    return holdings(scan_customers(files), scan_account_range(files), addresses)


# --------------------------------------------------------------------------
# Crawl: file registry, catalog tables and partitions
# --------------------------------------------------------------------------

REGISTRY_SCHEMA = (
    "path string, size bigint, modified_at timestamp_ntz, table_name string, partition string, "
    "partition_keys array<string>, partition_values array<string>, data_rows bigint, header array<string>, "
    "column_stats " + COLUMN_STATS_TYPE
)


def catalog_columns(names: Sequence[str]) -> list[str]:
    """Header names as a catalog table accepts them: a blank name becomes
    ``column``, and one that repeats an earlier name in any letter case gets
    a number."""
    out: list[str] = []
    for name in names:
        base = name if name.strip() else "column"
        unique, n = base, 1
        while unique.lower() in {o.lower() for o in out}:
            n += 1
            unique = f"{base}_{n}"
        out.append(unique)
    return out


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class LakeCrawler:
    """Crawls a lake listing into a catalog database.

    State lives under ``state_root``: a versioned registry of crawled files
    (one row per data file with its table, partition, header and record
    count) and one Parquet folder per table holding its typed records,
    partitioned like the lake.  A crawl parses only files that are new or
    changed since the registry's last version and appends the records of new
    ones.  A changed file rewrites the partitions it touches; a column of
    another type, or an earlier crawl that stopped while publishing, rewrites
    the table.  A new column rewrites nothing.
    The registry commit comes last and is keyed by ``crawl_id``, so rerunning
    a crawl after a stop registers nothing twice, and partitions found by
    earlier crawls are kept, unless a ``complete`` listing shows that all their
    files are gone.

    Tables whose names differ only in letter case or in characters that a
    catalog does not take are registered under numbered names; see
    :meth:`catalog_names`.  The registry keeps header names as written; the registered table has them
    in the form of :func:`catalog_columns`.  A table whose files have no
    header yet is listed but not registered, since Parquet needs a column.
    """

    def __init__(self, spark: SparkSession, state_root: str, database: str = CATALOG_DATABASE, root: str = LAKE_ROOT):
        self.spark = spark
        self.state_root = state_root.rstrip("/")
        self.database = catalog_name(database)
        self.root = root
        self.registry = VersionedTable(spark, f"{self.state_root}/registry", REGISTRY_SCHEMA)
        self._named = VersionedTable(spark, f"{self.state_root}/names", "table_name string, name string")
        self._names: dict[str, str] | None = None

    def registered(self) -> DataFrame:
        current = self.registry.read()
        return current if current is not None else self.spark.createDataFrame([], REGISTRY_SCHEMA)

    def catalog_names(self) -> dict[str, str]:
        """The name in the catalog of every table found so far.  A table keeps
        its name in later crawls."""
        if self._names is None:
            named = self._named.read()
            self._names = {r.table_name: r.name for r in named.collect()} if named is not None else {}
        return self._names

    def _name_tables(self, tables: Sequence[str]) -> None:
        names = dict(self.catalog_names())
        new = [t for t in sorted(tables) if t not in names]
        for table in new:
            base = name = catalog_name(table)
            taken, n = {x.lower() for x in names.values()}, 1
            while name.lower() in taken:
                n += 1
                name = f"{base}_{n}"
            names[table] = name
        if new:
            self._named.append(uuid.uuid4().hex, self.spark.createDataFrame([(t, names[t]) for t in new], self._named.schema))
            self._names = names

    def table_path(self, table: str) -> str:
        return f"{self.state_root}/tables/{self.catalog_names().get(table, catalog_name(table))}"

    def full_name(self, table: str) -> str:
        return f"{quoted(self.database)}.{quoted(self.catalog_names().get(table, catalog_name(table)))}"

    def crawl(self, files: DataFrame, crawl_id: str, complete: bool = False) -> DataFrame:
        """Crawl ``files``; a crawl id already committed is a no-op.  A
        ``complete`` listing names every file of the lake, so the records of
        files that it lacks go, and partitions and tables without files too."""
        if crawl_id in self.registry.applied():
            return self.summary()
        # Left behind by a crawl that stopped before its commit.
        pending = f"{self.state_root}/pending/{len(self.registry.ledger()):08d}"
        stopped = path_exists(self.spark, pending)
        attempt = f"{pending}/{uuid.uuid4().hex}"

        known = self.registered()
        data = classify(files, self.root).where(F.col("is_data"))
        fresh = data.drop("content").join(known.select("path", "modified_at", "size"), ["path", "modified_at", "size"], "left_anti").join(
            known.select("path", F.lit(True).alias("changed")), "path", "left")
        fresh = self._stored(fresh, f"{attempt}/files")
        contents = data.select("path", "modified_at", "content", *FILE_CARRY)
        if self.registry.ledger():
            contents = contents.join(fresh.select("path", "modified_at"), ["path", "modified_at"], "left_semi")
        records = self._stored(file_records(contents, carry=("modified_at",) + FILE_CARRY), f"{attempt}/records", "table_name")

        per_file = records.groupBy("path", "modified_at").agg(
            F.count_if(~F.col("is_header")).cast("bigint").alias("data_rows"),
            F.first("header", ignorenulls=True).alias("header"),
        ).join(file_type_stats(records), ["path", "modified_at"], "left")
        rows = fresh.join(per_file, ["path", "modified_at"], "left").select(
            *[c for c in known.columns if c not in ("data_rows", "header", "column_stats")],
            F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
            F.coalesce("header", F.array().cast("array<string>")).alias("header"),
            F.coalesce("column_stats", F.array().cast(COLUMN_STATS_TYPE)).alias("column_stats"),
        ).select(*known.columns)
        kept = known.join(fresh.select("path"), "path", "left_anti").select(known.columns)
        touched = fresh.select("table_name", "partition", F.coalesce("changed", F.lit(False)).alias("changed"))
        if complete:
            gone = self._stored(known.join(data.select("path"), "path", "left_anti").select("path", "table_name", "partition"), f"{attempt}/gone")
            kept = kept.join(gone.select("path"), "path", "left_anti").select(known.columns)
            touched = touched.union(gone.select("table_name", "partition", F.lit(True)))
        merged = self._stored(kept.unionByName(latest_by_key(rows, ["path"], ["modified_at"])), f"{attempt}/registry")

        # Schemas and one line per table: small, whatever the lake's size.
        touched = self._stored(touched.groupBy("table_name", "partition").agg(F.bool_or("changed").alias("changed")), f"{attempt}/touched")
        held = merged.groupBy("table_name", "partition").agg(F.sum("data_rows").alias("held"))
        changes = touched.join(held, ["table_name", "partition"], "left").groupBy("table_name").agg(
            F.bool_or("changed").alias("changed"), F.bool_or(F.col("changed") & (F.coalesce("held", F.lit(0)) == 0)).alias("emptied"))
        in_tables = merged.join(touched.select("table_name").distinct(), "table_name", "left_semi")
        types = {(r.table_name, r.column_name): r.data_type for r in types_from_stats(in_tables).collect()}
        orders = {r.table_name: r for r in column_order(in_tables).collect()}
        changes = changes.orderBy("table_name").collect()
        self._name_tables([c.table_name for c in changes])
        for change in changes:
            table = change.table_name
            keys = list(orders[table].partition_keys) if table in orders else []
            names = [n for n in orders[table].columns if n not in keys] + keys if table in orders else []
            schema = [(n, types.get((table, n), "string")) for n in names]
            if len(names) > len(keys):
                in_table = F.col("table_name") == table
                self._publish_table(table, schema, keys, records.where(in_table), data.where(in_table), fresh.where(in_table),
                                    touched.where(in_table), whole=stopped or change.emptied, changed=change.changed)
            elif change.changed:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")
        self.registry.replace(crawl_id, merged)
        remove_folder(self.spark, attempt)
        return self.summary()

    def _stored(self, df: DataFrame, path: str, *by: str) -> DataFrame:
        df.write.partitionBy(*by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _publish_table(self, table: str, schema: list[tuple[str, str]], keys: list[str], records: DataFrame,
                       files: DataFrame, fresh: DataFrame, touched: DataFrame, whole: bool, changed: bool) -> None:
        """Add the records of fresh files to the table and register it.  The
        table's other files are parsed again only where their rows must be
        written anew: all for a ``whole`` rewrite or a column of another type,
        those of the ``touched`` partitions when a file ``changed`` or went."""
        columns = list(zip(catalog_columns([n for n, _ in schema]), [t for _, t in schema]))
        parted = [c for c, _ in columns[len(columns) - len(keys):]]
        whole = whole or not self._only_adds_columns(table, schema, columns, parted)
        if whole or changed:
            rest = files.join(fresh.select("path", "modified_at"), ["path", "modified_at"], "left_anti")
            if not whole:
                rest = rest.join(touched.select("partition"), "partition", "left_semi")
            records = records.unionByName(file_records(
                rest.select("path", "modified_at", "content", *FILE_CARRY), carry=("modified_at",) + FILE_CARRY))
        rows = records.where(~F.col("is_header")).select(
            *[column_of(n, t).alias(c) for (n, t), (c, _) in zip(schema, columns)])
        writer = rows.write.mode("overwrite" if whole or changed else "append").partitionBy(*parted)
        if parted and not whole:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.table_path(table))
        self._register(table, columns, parted)

    def _only_adds_columns(self, table: str, schema: list[tuple[str, str]], columns: list[tuple[str, str]], parted: list[str]) -> bool:
        """Whether files written so far fit ``columns``: each file keeps the
        schema it was written with, and a column that it lacks reads as null.  A
        column of another type needs its text parsed again (``007`` is no longer
        7), and so may names that the catalog numbers."""
        held = self._registered_schema(table)
        if held is None or held == columns:
            return held is not None
        by = [c.name for c in self.spark.catalog.listColumns(self.full_name(table)) if c.isPartition]
        return by == parted and set(held) <= set(columns) and [n for n, _ in schema] == [c for c, _ in columns]

    def _registered_schema(self, table: str) -> list[tuple[str, str]] | None:
        """Columns of the table as this crawler registered it, if it did."""
        name = self.full_name(table)
        if not self.spark.catalog.tableExists(name):
            return None
        place = next((r.data_type for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
                      if r.col_name == "Location"), "")
        if not place.rstrip("/").endswith(self.table_path(table).split(":", 1)[-1]):
            return None
        return [(f.name, f.dataType.simpleString().replace("timestamp_ntz", "timestamp"))
                for f in self.spark.table(name).schema.fields]

    def _register(self, table: str, columns: list[tuple[str, str]], parted: list[str]) -> None:
        """Register ``table`` over its Parquet folder (replacing a registration
        with another schema or location) and add its partitions."""
        name = self.full_name(table)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}")
        if self._registered_schema(table) != columns:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        cols = ", ".join(f"{quoted(c)} {'timestamp_ntz' if t == 'timestamp' else t}" for c, t in columns)
        by = f" PARTITIONED BY ({', '.join(map(quoted, parted))})" if parted else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{by} LOCATION '{self.table_path(table)}'")
        if parted:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def summary(self) -> DataFrame:
        """One row per crawled table: location, files, data records, columns
        in order of first appearance and partition keys in path order."""
        reg = self.registered()
        counts = reg.groupBy("table_name").agg(
            F.count(F.lit(1)).alias("file_count"), F.sum("data_rows").cast("bigint").alias("data_rows")
        )
        return counts.join(column_order(reg), "table_name", "left").select(
            "table_name", F.concat(F.lit(self.root), F.col("table_name"), F.lit("/")).alias("location"),
            "file_count", "data_rows",
            *[F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("columns", "partition_keys")],
        )

    def partitions(self) -> DataFrame:
        return partitions_of(self.registered())

    def contents(self) -> DataFrame:
        """Files and records per table and partition (empty for files that lie
        in none)."""
        return self.registered().groupBy("table_name", "partition").agg(
            F.count(F.lit(1)).alias("file_count"), F.sum("data_rows").cast("bigint").alias("data_rows"))


def lake_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    crawler = LakeCrawler(spark, workspace(spark, "lake_crawl"), CATALOG_DATABASE)
    return crawler.crawl(lake_listing(spark, tables_dir), "crawl-1")


FIRST_ARRIVAL_BEFORE = dt.datetime(2026, 7, 1)


def lake_incremental_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl the files that had landed before the first arrival cut-off, then
    crawl again after the rest landed; return the registered partitions."""
    files = lake_listing(spark, tables_dir)
    crawler = LakeCrawler(spark, workspace(spark, "lake_incremental_crawl"), CATALOG_DATABASE)
    crawler.crawl(files.where(F.col("modified_at") < ntz(FIRST_ARRIVAL_BEFORE)), "arrival-1")
    crawler.crawl(files, "arrival-2")
    return crawler.partitions()
