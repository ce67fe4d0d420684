"""Reproducible synthetic tables.

A table is described by a function per column that turns a :class:`Draws` (the
row's id and the column's own random numbers) into a ``Column``.  The functions
here make the common ones: :func:`one_of`, :func:`mostly`, :func:`birth_date`
and :func:`expression` for any Spark SQL.

Every draw is a hash of (seed, column, row id, draw), so a table depends
only on its seed and size, never on partitioning, and any row can be
regenerated on its own.  Rows are produced by ``spark.range``: generation
is spread over all tasks and nothing passes through the driver.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.sources.tables import read_table

# Given names and surnames used for synthetic customers.
FIRST_NAMES = [
    "James", "Mary", "Robert", "Patricia", "John", "Jennifer", "Michael", "Linda", "David", "Elizabeth",
    "William", "Barbara", "Richard", "Susan", "Joseph", "Jessica", "Thomas", "Sarah", "Charles", "Karen",
    "Christopher", "Lisa", "Daniel", "Nancy", "Matthew", "Betty", "Anthony", "Sandra", "Mark", "Margaret",
    "Donald", "Ashley", "Steven", "Kimberly", "Andrew", "Emily", "Paul", "Donna", "Joshua", "Michelle",
]
LAST_NAMES = [
    "Smith", "Johnson", "Williams", "Brown", "Jones", "Garcia", "Miller", "Davis", "Rodriguez", "Martinez",
    "Hernandez", "Lopez", "Gonzalez", "Wilson", "Anderson", "Thomas", "Taylor", "Moore", "Jackson", "Martin",
    "Lee", "Perez", "Thompson", "White", "Harris", "Sanchez", "Clark", "Ramirez", "Lewis", "Robinson",
    "Walker", "Young", "Allen", "King", "Wright", "Scott", "Torres", "Nguyen", "Hill", "Flores",
]
MARITAL_STATUSES = ["single", "married", "divorced", "widowed"]


def uniform_sql(seed: int, column: str, draw: int = 0) -> str:
    """SQL for a uniform draw in [0, 1) from the first 32 bits of
    ``md5('seed:column:draw:id')``."""
    name = column.replace("'", "''")
    key = f"concat_ws(':', '{seed}', '{name}', '{draw}', CAST(id AS STRING))"
    return f"(CAST(conv(substring(md5({key}), 1, 8), 16, 10) AS DOUBLE) / 4294967296.0)"


def uniform(seed: int, column: str, draw: int = 0) -> Column:
    return F.expr(uniform_sql(seed, column, draw))


@dataclass(frozen=True)
class Draws:
    """What a column of one row may use: ``id`` counts from 0 without gaps, and
    ``number(k)`` is the column's k-th random number in [0, 1)."""

    seed: int
    column: str

    @property
    def id(self) -> Column:
        return F.col("id")

    def number(self, k: int = 0) -> Column:
        return uniform(self.seed, self.column, k)


Maker = Callable[[Draws], Column]


def _choice(values: Sequence[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.floor(number * len(values)) + 1).cast("int"))


def one_of(values: Sequence[str]) -> Maker:
    """Each value equally often."""
    return lambda draws: _choice(values, draws.number())


def mostly(value: str, share: float, others: Sequence[str]) -> Maker:
    """``value`` with probability ``share``, else one of ``others``."""
    return lambda draws: F.when(draws.number() < share, value).otherwise(_choice(others, draws.number(1)))


def birth_date(youngest: int, oldest: int, as_of: dt.date) -> Maker:
    """A birth date that gives an age of ``youngest`` to ``oldest`` years on
    ``as_of``, every day equally often."""
    last = as_of.replace(year=as_of.year - youngest)
    first = as_of.replace(year=as_of.year - oldest - 1) + dt.timedelta(days=1)
    return lambda draws: F.date_add(F.lit(first), F.floor(draws.number() * ((last - first).days + 1)).cast("int"))


def expression(sql: str) -> Maker:
    """Any Spark SQL over ``id``; ``:u`` and ``:v`` stand for two random numbers."""

    def make(draws: Draws) -> Column:
        numbers = {f":{name}": uniform_sql(draws.seed, draws.column, k) for k, name in enumerate("uv")}
        return F.expr(re.sub(r":[uv]\b", lambda m: numbers[m[0]], sql))

    return make


def country_codes(spark: SparkSession) -> list[str]:
    """All ISO 3166-1 alpha-3 codes but the USA's, as Java's locales list them."""
    locale = spark.sparkContext._jvm.java.util.Locale
    return sorted({locale("", code).getISO3Country() for code in locale.getISOCountries()} - {"USA"})


def generate_table(spark: SparkSession, n: int, columns: dict[str, Maker], seed: int, partitions: int | None = None) -> DataFrame:
    """``n`` rows with the given columns, in their order."""
    rows = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    return rows.select(*[make(Draws(seed, name)).alias(name) for name, make in columns.items()])


def generate_customers(spark: SparkSession, n: int, seed: int, as_of: dt.date, partitions: int | None = None) -> DataFrame:
    """The master-data customer table: id, names, birth date for an age of
    18 to 99, citizenship (USA with probability 0.95, else any other country)
    and one of four marital statuses."""
    columns = {
        "id": lambda draws: draws.id,
        "first_name": one_of(FIRST_NAMES),
        "last_name": one_of(LAST_NAMES),
        "dob": birth_date(18, 99, as_of),
        "citizenship": mostly("USA", 0.95, country_codes(spark)),
        "marital_status": one_of(MARITAL_STATUSES),
    }
    return generate_table(spark, n, columns, seed, partitions)


GENERATOR_SEED = 42
AS_OF = dt.date(2026, 1, 1)


def generate_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A synthetic customer master with as many rows as the warehouse's
    customer table, so the generated volume follows the data's scale."""
    n = read_table(spark, tables_dir, "customer").count()
    return generate_customers(spark, n, GENERATOR_SEED, AS_OF)
