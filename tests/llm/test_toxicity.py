"""Segments against their definition, and accuracy on unseen texts made up here."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa

from sparklake.llm import toxicity as tx

SCHEMA = "doc_id long, text string, score double"


def test_maximal_segments_equal_their_definition():
    rng = np.random.default_rng(4)

    def best(score, low, high):
        # the best segment (the shortest of equals), then what lies on both sides of it
        found = [(-score[i:j].sum(), j - i, i, j) for i in range(low, high) for j in range(i + 1, high + 1)]
        if not found or -min(found)[0] <= 0:
            return []
        s, _, i, j = min(found)
        return best(score, low, i) + [(i, j, -s)] + best(score, j, high)

    for _ in range(60):
        score = rng.normal(-0.1, 1, rng.integers(0, 25))
        got, want = tx.maximal_segments(score), best(score, 0, len(score))
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert np.allclose([g[2] for g in got], [w[2] for w in want])


def test_unseen_texts_are_told_apart(spark):
    rng = random.Random(8)
    clean, bad = [f"word{i}" for i in range(300)], ["scumbag", "vermin", "filth"]  # made up for the test
    rows, labels = [], []
    for i in range(1200):
        words = rng.choices(clean, k=rng.choice([5, 40, 200]))
        toxic = rng.random() < 0.2
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic)))
    rows += [(2000, None, 0.5), (2001, "", 0.5), (None, "word1", 0.5), (2002, "word1 " * 5000, 0.5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = tx.without_toxic(docs, spark.createDataFrame(labels[:800] + [(None, 1), (3, None)], "doc_id long, toxic int"))
    kept = {r.doc_id for r in left.collect()}
    assert left.columns == docs.columns and {2000, 2001, None, 2002} <= kept
    assert sum((i in kept) == bool(t) for i, t in labels[800:]) <= 8
    assert tx.without_toxic(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, toxic int")).count() == 0


def made_up_tables(spark, path, flip):
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(1500):
        toxic = int(rng.random() < 0.2)
        words = rng.choices([f"word{k}" for k in range(300)], k=60)
        words[30:30 + 4 * toxic] = ["scumbag", "vermin", "filth", "scumbag"][:4 * toxic]  # made up for the test
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, 1 - toxic if flip and crc32(str(i).encode()) % 4 == 2 else toxic))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return labels


def test_held_out_labels_are_never_used(spark, tmp_path):
    labels = made_up_tables(spark, tmp_path / "a", False)
    made_up_tables(spark, tmp_path / "b", True)
    a, b = (sorted(tx.document_toxicity(spark, str(tmp_path / t)).collect()) for t in "ab")
    assert a == b and [r.held_out for r in a] == [crc32(str(i).encode()) % 4 == 2 for i, _ in labels]
    assert sum(r.predicted != t for r, (_, t) in zip(a, labels) if r.held_out) <= 4


def test_few_clean_texts_have_a_passage(spark, tmp_path):
    labels = dict(made_up_tables(spark, tmp_path, False))
    docs, known = (spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("documents", "labels"))
    model = tx.fit(docs, known.where(~tx.held_out()))
    found = {r.doc_id for r in tx.toxic_passages(docs.where(tx.held_out()), model).collect()}
    unseen = {r.doc_id for r in docs.where(tx.held_out()).collect()}
    clean = {i for i in unseen if not labels[i]}
    assert len(found & clean) <= 0.04 * len(clean) and len(found - clean) >= 0.95 * len(unseen - clean)


def test_passages_with_the_same_words_are_all_found(spark):
    insult, calm = "scumbag vermin filth", " ".join(f"word{i}" for i in range(100))  # made up for the test
    slots = tx.word_slots(pa.array([insult]))[0]
    scores = np.full(1 << tx.WORD_BITS, -tx.DRIFT)
    scores[slots[0]] = 4.0
    model = tx.ToxicityModel(scores, 1.0, -4.0, 1.0, 0.0)
    texts = [(1, f"{calm} {insult} {calm} {insult} {calm}"), (2, calm), (3, None)]
    found = tx.toxic_passages(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()
    assert [(r.doc_id, r.passage) for r in found] == [(1, insult)] * 2
    # the text as a whole gathers no evidence from the repetition
    once, twice = (tx.evidence(model, *tx.word_slots(pa.array([t]))[:2])[0] for t in (f"{calm} {insult} {calm} {calm} a b c", texts[0][1]))
    assert once == twice > 0
