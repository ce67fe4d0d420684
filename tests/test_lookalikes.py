"""Invented customers against real ones; the small tables are made up."""

import datetime as dt
from collections import Counter

import pytest

from sparklake.plans.lake import customer_csv_scan
from sparklake.plans.lookalikes import generate_lookalike_customers, generate_lookalikes

SCHEMA = "first_name string, last_name string, dob date, citizenship string, marital_status string"


def check(real, made, n, error):
    assert sorted(r.id for r in made) == list(range(n))
    people = {(r.first_name, r.last_name, r.dob) for r in real}
    assert not people & {(r.first_name, r.last_name, r.dob) for r in made}
    for value in (lambda r: r.first_name, lambda r: r.last_name, lambda r: r.dob and r.dob.year,
                  lambda r: r.citizenship, lambda r: r.marital_status):
        want, got = Counter(map(value, real)), Counter(map(value, made))
        assert set(got) <= set(want)
        assert max(abs(want[v] / len(real) - got[v] / n) for v in want) <= error


def test_lookalikes_of_the_lake(spark, odd):
    check(customer_csv_scan(spark, odd).collect(), generate_lookalike_customers(spark, odd).collect(), 200_000, 0.005)


def test_hot_null_and_taken_values(spark, scratch):
    every_day = [("Ann", "Hot", dt.date(2001, 1, 1) + dt.timedelta(days=d), "USA", None) for d in range(364)]
    others = [(None, f"n{i}", dt.date(1950 + i % 40, 2, 1), "" if i % 2 else None, "single") for i in range(20_000)]
    real = spark.createDataFrame(every_day + others + [("Ann", "Hot", None, "USA", "x")] * 50, SCHEMA)
    made = generate_lookalikes(spark, real, 30_000, 7, f"{scratch}/a").collect()
    check(real.collect(), made, 30_000, 0.012)
    again = generate_lookalikes(spark, real.repartition(5), 30_000, 7, f"{scratch}/b").collect()
    assert sorted(map(str, again)) == sorted(map(str, made))


def test_nobody_to_look_like(spark, scratch):
    assert generate_lookalikes(spark, spark.createDataFrame([], SCHEMA), 10, 1, f"{scratch}/a").isEmpty()
    one = spark.createDataFrame([("Ann", "B", None, None, None)], SCHEMA)
    with pytest.raises(ValueError, match="every birthday"):
        generate_lookalikes(spark, one, 3, 1, f"{scratch}/b")
