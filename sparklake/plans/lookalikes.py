"""A stand-in customer master: values as frequent as among real customers,
drawn column by column, and none of the real people.

Every draw is a hash of seed, column and row id (see
:mod:`sparklake.plans.synth`), so the same seed and customers give the same
rows however the work is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklake.plans.lake import lake_listing, scan_customers
from sparklake.plans.synth import uniform
from sparklake.sources.tables import workspace

SEED, ROWS = 42, 200_000
ATTEMPTS = 20
LOTS = 64
DRAWN = ["first_name", "last_name", "birth_year", "citizenship", "marital_status"]


class Frequencies:
    """The values of one column, laid end to end on a line on which each takes
    as much room as it has rows; null is a value too.

    A draw is a point of that line.  To find its value by an equal key, the line
    is cut into as many cells as there are values.  Each cell lists the values
    that reach into it, two on average, and every cell is drawn equally often,
    however common a value is."""

    def __init__(self, rows: DataFrame, column: str, total: int):
        counts = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")).withColumn(
            "lot", F.pmod(F.xxhash64("value"), F.lit(LOTS)))
        self.column, self.total = column, total
        self.width = max(1, total // max(1, counts.count()))
        lots = counts.groupBy("lot").agg(F.sum("n").alias("size"))
        before = lots.select("lot", (F.sum("size").over(Window.orderBy("lot")) - F.col("size")).alias("before"))
        end = F.col("before") + F.sum("n").over(Window.partitionBy("lot").orderBy("value"))
        ranges = counts.join(before, "lot").select("value", "n", end.alias("stop")).withColumn("start", F.col("stop") - F.col("n"))
        self.cells = ranges.select("value", "start", "stop", F.explode(F.sequence(
            F.floor(F.col("start") / self.width), F.floor((F.col("stop") - 1) / self.width))).alias("cell"))

    def draw(self, rows: DataFrame, seed: int, attempt: int) -> DataFrame:
        """``rows`` (with ``id``) and a value for each under the column's name."""
        points = rows.withColumn("_at", F.floor(uniform(seed, self.column, attempt) * self.total))
        points = points.withColumn("_cell", F.floor(F.col("_at") / self.width))
        found = (F.col("_cell") == F.col("cell")) & (F.col("_at") >= F.col("start")) & (F.col("_at") < F.col("stop"))
        return points.join(self.cells, found).select(*rows.columns, F.col("value").alias(self.column))


def days_of(year: Column) -> Column:
    """The dates of a year; a single null for no year."""
    first = F.make_date(year, F.lit(1), F.lit(1))
    return F.when(year.isNull(), F.array(F.lit(None).cast("date"))).otherwise(
        F.sequence(first, F.make_date(year, F.lit(12), F.lit(31))))


def generate_lookalikes(spark: SparkSession, real: DataFrame, n: int, seed: int, state: str) -> DataFrame:
    """``n`` invented customers with the value frequencies of ``real``; none if
    ``real`` is empty.

    Names, birth year, citizenship and marital status are drawn on their own.
    The birthday is any day on which no real person of that name was born.  In
    the rare case that a year has no such day left, the whole row is drawn anew;
    after ``ATTEMPTS`` draws the customers are too alike to invent others, which
    is an error.  ``state`` keeps the rows of each attempt."""
    total = real.count()
    known = real.withColumn("birth_year", F.year("dob"))
    columns = [Frequencies(known, c, total) for c in DRAWN] if total else []
    name = ["first_name", "last_name", "birth_year"]
    taken = known.groupBy(*[F.col(c).alias(f"real_{c}") for c in name]).agg(
        F.collect_set("dob").alias("taken"), F.lit(True).alias("exists"))
    left = spark.range(n if total else 0)
    for attempt in range(ATTEMPTS):
        drawn = left
        for column in columns:
            drawn = column.draw(drawn, seed, attempt)
        if not columns:
            drawn = drawn.select("id", *[F.lit(None).cast(known.schema[c].dataType).alias(c) for c in DRAWN])
        same = F.lit(True)
        for c in name:
            same = same & F.col(c).eqNullSafe(F.col(f"real_{c}"))
        year = F.col("birth_year")
        free = F.when(year.isNull() & F.col("exists"), F.array().cast("array<date>")).otherwise(
            F.array_except(days_of(year), F.coalesce("taken", F.array().cast("array<date>"))))
        day = F.get("free", F.floor(uniform(seed, "dob", attempt) * F.size("free")).cast("int"))
        drawn.join(taken, same, "left").withColumn("free", free).select(
            "id", "first_name", "last_name", day.alias("dob"), "citizenship", "marital_status", (F.size("free") > 0).alias("new")
        ).write.parquet(f"{state}/attempt={attempt}")
        left = spark.read.parquet(f"{state}/attempt={attempt}").where(~F.col("new")).select("id")
        if left.isEmpty():
            return spark.read.parquet(state).where("new").drop("new", "attempt")
    raise ValueError(f"real customers take every birthday of the drawn names, also after {ATTEMPTS} draws")


def generate_lookalike_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = workspace(spark, "generate_lookalike_customers")
    scan_customers(lake_listing(spark, tables_dir)).write.parquet(f"{folder}/real")
    return generate_lookalikes(spark, spark.read.parquet(f"{folder}/real"), ROWS, SEED, f"{folder}/rows")
