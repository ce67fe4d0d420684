"""Drawing towards a target against a version with plain dictionaries, on texts
made up here."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from sparklake.llm.targeting import draw_towards


def brute(rows, target, length, buckets, percent, least):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, length + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for x in texts for b in runs(x)[1]) for texts in ([r[1] for r in rows], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    out = []
    for doc, text, _ in rows:
        words, found = runs(text)
        gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    fit = sorted((r for r in out if r[5] >= least), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for k, r in enumerate(fit[: len(fit) * percent // 100]):
        r[4] = k + 1
    return sorted((tuple(r[:5]) for r in out), key=repr)


@pytest.mark.parametrize("length", [1, 3])
def test_draw_equals_plain_counting(spark, length):
    rng = random.Random(length)
    words = [*"ABCdef", "É", "naïve", "x1", "zwölf", "the"] + [f"w{i}" for i in range(300)]
    text = lambda k: "".join(rng.choice(words) + rng.choice([" ", "_", "\n", ", ", "\x00"]) for _ in range(k))
    rows = [(i, text(rng.choice([0, 3, 19, 20, 21, 80])), 1) for i in range(300)]
    rows += [(None, None, 1), (None, text(30), 1), (900, "", 1), (901, "?!", 1), (902, "word " * 50_000, 1), rows[7], rows[7]]
    target = [text(30) for _ in range(20)] + [None, ""]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int").repartition(5)
    got = draw_towards(docs, spark.createDataFrame([(t,) for t in target], "text string"), length, 500, 30, 20)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute(rows, target, length, 500, 30, 20)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert draw_towards(none, none).count() == 0
    assert draw_towards(spark.createDataFrame([(1, "a b")], none.schema), none).first().rank is None
