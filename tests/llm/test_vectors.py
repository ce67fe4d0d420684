"""Both searches against all products, on vectors made up here."""

import math
import random

from pyspark.sql import functions as F

from sparklake.llm import vectors as vs

SCHEMA = "vec_id long, embedding array<float>, rank int"


def rows(n, seed):
    rng = random.Random(seed)
    centers = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(6)]
    out = [(i, [float(F32(c + rng.gauss(0, 0.5))) for c in rng.choice(centers)], 1) for i in range(n)]
    out += [(n + i, out[0][1], 1) for i in range(30)]
    return out


def F32(x):
    return math.ldexp(round(math.ldexp(x, 18)), -18)


def brute(data, measure, every, k):
    want = {}
    for q, v, _ in data:
        if q % every == 0:
            hits = sorted((-measure(v, x), i) for i, x, _ in data if i != q and len(x) == len(v))[:k]
            want[q] = [(r + 1, i, -s) for r, (s, i) in enumerate(hits)]
    return want


def collected(df):
    got = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return got


def test_exact_search(spark, monkeypatch):
    monkeypatch.setattr(vs, "SHARD", 60)
    monkeypatch.setattr(vs, "TILE", 10)
    monkeypatch.setattr(vs, "FAN", 3)
    data = rows(400, 1) + [(900, [1e30] * 16, 1), (950, [3.0, 4.0], 1), (951, [1.0, -2.0], 1)]
    whole = lambda a, b: max(-vs.LIMIT, min(vs.LIMIT, sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))))
    odd = [(None, [1.0] * 16, 1), (1000, None, 1), (1050, [1.0, None], 1), (1100, [float("nan")] * 16, 1), (1150, [float("inf")] * 16, 1), (1200, [], 1), data[3]]
    as_float = [(i, [float(x) for x in spark.createDataFrame([(v,)], "v array<float>").first()[0]] if i == 900 else v, r) for i, v, r in data]
    got = collected(vs.exact_top(spark.createDataFrame(data + odd, SCHEMA), F.col("vec_id") % 50 == 0, 5))
    assert got == brute(as_float, whole, 50, 5)
    assert vs.exact_top(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0, 5).count() == 0


def test_forest_gives_full_lists_among_copies(spark):
    rng = random.Random(9)
    data = []
    for copies in range(2, 41):  # far apart from each other
        vector = [F32(rng.gauss(0, 40)) for _ in range(16)]
        data += [(len(data) + i, vector, 1) for i in range(copies)]
    few = [(9000 + i, [1.0, F32(i / 7)], 1) for i in range(12)]  # fewer than 20 others of this length
    got = collected(vs.forest_top(spark.createDataFrame(data + few, SCHEMA), F.lit(True), 20))
    assert {len(got[i]) for i, _, _ in data} == {20} and {len(got[i]) for i, _, _ in few} == {11}
    assert all(q not in {i for _, i, _ in hits} and len({i for _, i, _ in hits}) == len(hits) for q, hits in got.items())


def test_forest_search(spark):
    data = rows(3000, 2)
    odd = [(5000, [0.0] * 16, 1), (5020, None, 1), (None, None, 1)]
    got = collected(vs.forest_top(spark.createDataFrame(data + odd, SCHEMA), F.col("vec_id") % 20 == 0, 20))
    want = brute(data, lambda a, b: sum(x * y for x, y in zip(a, b)), 20, 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    of = {i: v for i, v, _ in data}
    assert all(abs(s - sum(x * y for x, y in zip(of[q], of[i]))) < 1e-9 for q, hits in got.items() for _, i, s in hits)
    found = sum(len({i for _, i, _ in got[q]} & {i for _, i, _ in want[q]}) for q in want)
    assert found >= 0.9 * 20 * len(want)
