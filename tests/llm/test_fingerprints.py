"""Fingerprints and their groups, on texts and bits made up here."""

import random

import pyarrow as pa
import pytest

from sparklake.llm.fingerprints import BITS, as_text, close_groups, likeness, simhash, with_fingerprints


def test_likeness_follows_common_text(spark):
    rng = random.Random(8)
    words = [f"wört{i}" for i in range(900)]
    rows = []
    for i in range(60):
        text = " ".join(rng.choices(words, k=rng.choice([60, 400])))
        half = text[: len(text) // 2] + " ".join(rng.choices(words, k=300))[: len(text) // 2]
        rows.append((i, text, text.upper().replace("Ö", "ö").replace(" ", " \n"), half, " ".join(rng.choices(words, k=90))))
    df = spark.createDataFrame(rows, "doc_id long, text string, same string, half string, other string")
    got = with_fingerprints(df, {"text": "a", "same": "b", "half": "c", "other": "d"}, ["doc_id"])
    for r in got.select("a", "b", as_text("a").alias("hex"), likeness("a", "c").alias("half"), likeness("a", "d").alias("other")).collect():
        assert r.a == r.b and len(r.hex) == BITS // 4 and [int(r.hex[i:i + 8], 16) for i in range(0, 64, 8)] == r.a
        assert 0.2 < r.half < 0.8 and r.other < 0.35


def test_null_empty_and_very_long_texts(spark):
    rows = [(None, None), (1, ""), (2, " \t"), (3, "one"), (3, "ONE"), (4, "a b " * 200_000), (4, "a b " * 200_000)]
    df = spark.createDataFrame(rows, "print long, text string")  # the id's name clashes with a column of the search
    got = [r.f for r in with_fingerprints(df, {"text": "f"}, ["print"]).orderBy("print").collect()]
    assert got[0] == got[1] == got[2] == [0] * 8 and got[3] == got[4] != got[5] and got[5] == got[6]
    assert with_fingerprints(df.limit(0), {"text": "f"}, ["print"]).count() == 0
    assert simhash(pa.array([], pa.string())).shape == (0, 8)


@pytest.mark.parametrize("tile", [200_000, 15])
def test_groups_equal_a_comparison_of_all_pairs(spark, tile):
    rng = random.Random(tile)
    values = []
    for _ in range(30):
        base = rng.getrandbits(BITS)
        for _ in range(12):
            values.append(base)
            for bit in rng.sample(range(BITS), rng.choice([1, 3, 6, 7, 8])):
                base ^= 1 << bit
    values += values[:5]
    group = list(range(len(values)))
    for i, x in enumerate(values):
        for j in range(i):
            if (x ^ values[j]).bit_count() <= 7 and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    blocks = [[(v >> 32 * k) & 0xFFFFFFFF for k in range(8)] for v in values]
    want = {}
    for b, g in zip(blocks, group):
        want.setdefault(g, set()).add(tuple(b))
    got = {}
    for r in close_groups(spark.createDataFrame([(b,) for b in blocks], "print array<long>").repartition(5), tile=tile).collect():
        got.setdefault(r.group, set()).add(tuple(r.print))
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))
    with pytest.raises(ValueError):
        close_groups(spark.createDataFrame([], "print array<long>"), radius=8)
