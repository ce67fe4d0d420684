"""Resampling on texts made up here: good and bad text use other words."""

import math
import random
from collections import Counter

import pyarrow as pa

from sparklake.llm.resampling import BITS, gram_slots, resample


def test_draws_documents_like_the_good_ones(spark):
    rng = random.Random(6)
    good, bad = [f"g{i}" for i in range(200)], [f"b{i}" for i in range(200)]
    kinds = [rng.random() < 0.7 for _ in range(900)]
    rows = [(i, " ".join(rng.choices(good if k else bad, k=40)), 1.0) for i, k in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key double")
    labels = spark.createDataFrame([(i, int(k)) for i, k in enumerate(kinds[:400])] + [(None, 1)], "doc_id long, quality int")
    got = {r.doc_id for r in resample(docs, labels, 0.6).collect()}
    assert len(got) == 540 and all(kinds[i] for i in got)
    assert got == {r.doc_id for r in resample(docs.repartition(7), labels, 0.6).collect()}
    odd = spark.createDataFrame([(None, None, 1.0), (1, "", 1.0), (1, "", 1.0)], docs.schema)
    assert resample(odd, labels.limit(0)).count() == 3
    assert resample(docs.limit(0), labels).count() == 0


def test_weights_follow_the_two_models(spark):
    """Every weight against a word-by-word statement of the models, among them
    that of a very long text; ties and repeated rows are kept together."""
    rng = random.Random(8)
    texts = [" ".join(rng.choices([f"w{j}" for j in range(60)], k=rng.randrange(0, 30))) for _ in range(120)]
    texts += ["w1 w2 " * 200_000, "  \n", "", None, texts[0]]
    rows = list(enumerate(texts)) + [(0, texts[0])] * 2
    good = {i for i in range(120) if i % 3}
    labels = spark.createDataFrame([(i, int(i in good)) for i in range(120)], "doc_id long, quality int")

    def slots(text):
        return gram_slots(pa.array([text], pa.string()))[0].tolist()

    every, best = Counter(), Counter()
    for i, text in rows:
        every.update(slots(text))
        if i in good:
            best.update(slots(text))
    n = 1 << BITS
    total, chosen = sum(every.values()) + 0.01 * n, sum(best.values()) + n

    def weight(slot):
        base = (every[slot] + 0.01) / total
        return math.log((best[slot] + n * base) / chosen / base)

    got = resample(spark.createDataFrame(rows, "doc_id long, text string"), labels, 1.0).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _ in rows)
    for r in got:
        exact = sum(times * weight(slot) for slot, times in Counter(slots(texts[r.doc_id])).items())
        assert math.isclose(r.log_weight, exact, rel_tol=1e-6, abs_tol=1e-6)
    assert len({r.key for r in got if r.doc_id == 0}) == 1
    words = len("a b c a b".split())
    assert len(slots("a b c a b")) == 2 * words - 1 and len(set(slots("a b c a b"))) == 6
