import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from sparklake.plans import copymodel, synth
from tests.compare import duck

AS_OF = dt.date(2026, 1, 1)


def py_uniform(seed, column, draw, i):
    return int(hashlib.md5(f"{seed}:{column}:{draw}:{i}".encode()).hexdigest()[:8], 16) / 4294967296.0


def test_generated_rows_follow_the_hash_rule(spark):
    rows = synth.generate_customers(spark, 500, 7, AS_OF).collect()
    assert [r.id for r in sorted(rows, key=lambda r: r.id)] == list(range(500))
    codes = synth.country_codes(spark)
    assert len(codes) > 200 and {"CAN", "ZWE"} <= set(codes)
    for r in rows:
        u = py_uniform(7, "first_name", 0, r.id)
        assert r.first_name == synth.FIRST_NAMES[int(u * len(synth.FIRST_NAMES))]
        cu, cv = py_uniform(7, "citizenship", 0, r.id), py_uniform(7, "citizenship", 1, r.id)
        expected = "USA" if cu < 0.95 else codes[int(cv * len(codes))]
        assert r.citizenship == expected
        age = AS_OF.year - r.dob.year - ((AS_OF.month, AS_OF.day) < (r.dob.month, r.dob.day))
        assert 18 <= age <= 99
        assert r.marital_status in synth.MARITAL_STATUSES


def test_generation_ignores_partitioning(spark):
    a = synth.generate_customers(spark, 2000, 3, AS_OF, partitions=1).collect()
    b = synth.generate_customers(spark, 2000, 3, AS_OF, partitions=13).collect()
    assert sorted(a) == sorted(b)


def test_distribution_is_close_to_stated(spark):
    df = synth.generate_customers(spark, 20000, 11, AS_OF)
    usa = df.where(F.col("citizenship") == "USA").count() / 20000
    assert 0.94 < usa < 0.96
    shares = {r.marital_status: r["count"] / 20000 for r in df.groupBy("marital_status").count().collect()}
    assert all(0.23 < s < 0.27 for s in shares.values()) and len(shares) == 4


def test_generate_job_scales_with_customer_table(spark, sf001):
    n = duck(sf001).execute("SELECT count(*) FROM customer").fetchone()[0]
    assert synth.generate_table_job(spark, sf001).count() == n


def test_expressions_and_own_columns(spark):
    columns = {"id": lambda draws: draws.id, "twice": synth.expression("id * 2"), "coin": synth.expression(":u < 0.5"),
               "const": lambda draws: F.lit("x")}
    df = synth.generate_table(spark, 10, columns, 1)
    rows = df.collect()
    assert [r.twice for r in sorted(rows)] == [2 * i for i in range(10)]
    assert all(r.const == "x" for r in rows)
    assert all(r.coin == (py_uniform(1, "coin", 0, r.id) < 0.5) for r in rows)


@pytest.mark.parametrize("which", ["sf001"])
def test_copy_time_model_accuracy(spark, request, which):
    tables = request.getfixturevalue(which)
    preds = copymodel.copy_time_model(spark, tables)
    actual = dict(duck(tables).execute(
        "SELECT DISTINCT log_id, execution_time FROM copy_log WHERE status LIKE 'COPY_SUCCESS%' "
        "AND object_size IS NOT NULL AND execution_time IS NOT NULL AND logged_at >= TIMESTAMP '2026-11-01'"
    ).fetchall())
    got = {r.log_id: r.predicted_seconds for r in preds.collect()}
    assert set(got) == set(actual)
    assert all(p > 0 for p in got.values())
    errors = sorted(abs(got[k] - a) / a for k, a in actual.items())
    assert errors[len(errors) // 2] <= 0.35
