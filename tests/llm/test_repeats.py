"""Repeated passages against a dictionary of every window, on texts made up
here: shared passages, periodic texts, copies, nulls and repeated rows."""

import hashlib
import random
import re

import pytest

from sparklake.llm import factors, suffixes

SCHEMA = "doc_id long, text string, place long"


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8)))
    passages = [" ".join(word() for _ in range(rng.choice([15, 22, 60]))) for _ in range(12)]
    texts = [None, "", "x", "ab " * 400, "ab " * 300 + "c", "a" * 99, "a" * 100, "a" * 101, "é" * 200]
    for _ in range(120):
        parts = [" ".join(word() for _ in range(rng.choice([1, 5, 30]))) for _ in range(rng.randint(1, 4))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage) // 3)
            parts.insert(rng.randrange(len(parts) + 1), passage[cut:] if rng.random() < 0.4 else passage)
        texts.append(rng.choice([" ", "\n"]).join(parts))
    texts += texts[20:30]
    rng.shuffle(texts)
    return [(i * 3, t, 1) for i, t in enumerate(texts)]


def covered(symbols, span, seen):
    gone = [False] * len(symbols)
    for i in range(len(symbols) - span + 1):
        window = tuple(symbols[i:i + span])
        if window in seen:
            gone[i:i + span] = [True] * span
        seen.add(window)
    return gone


@pytest.mark.parametrize("most", [50_000, 3])
def test_byte_passages(spark, tmp_path, monkeypatch, most):
    rows, seen, want = corpus(most), set(), {}
    for doc, text, _ in rows:
        data = (text or "").encode()
        gone = covered(data, 100, seen)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    found = suffixes.repeated_passages
    monkeypatch.setattr(suffixes, "repeated_passages", lambda docs: found(docs, most))
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = suffixes.passage_digests(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    left = {r.doc_id: r for r in suffixes.remove_passages(docs).collect()}
    assert all(r.place == 1 for r in left.values())
    assert {d for d, w in want.items() if w[1] < w[0] or not w[0]} >= set(left) >= {d for d, w in want.items() if not w[1]}


@pytest.mark.parametrize("most", [50_000, 3])
def test_word_passages(spark, most):
    rows, seen, want = corpus(most + 1), set(), {}
    for doc, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = covered(words, 20, seen)
        want[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = factors.remaining_words(spark.createDataFrame(rows, SCHEMA).repartition(4), most).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, 0)] * 3 + [(None, text, 0), (None, None, 0), (2, text + " end", 0)]
    got = factors.remaining_words(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 0, 0), (0, 40, 40)] + [(1, 40, 0)] * 3 + [(2, 41, 40)]
    left = suffixes.remove_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left)[:4] == [(0, "")] + [(1, text)] * 3
    empty = spark.createDataFrame([], SCHEMA)
    assert factors.remaining_words(empty).count() == suffixes.remove_passages(empty).count() == 0
