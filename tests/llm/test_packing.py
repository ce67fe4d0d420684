"""Packing against the tokenizer's own output, on texts made up here."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sparklake.llm.packing import best_fit, packed_documents


def test_best_fit_takes_the_tightest_bin():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 65, 400)
    bins, offsets = best_fit(lengths, 64)
    left, want = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        room = [(r, b) for b, r in enumerate(left) if r >= lengths[i]]
        if not room:
            left.append(64)
            room = [(64, len(left) - 1)]
        left[min(room)[1]] -= lengths[i]
        want[i] = min(room)[0]
    assert len(left) == bins.max() + 1
    assert all(64 - offsets[i] == r for i, r in want.items())


def test_every_token_is_packed_once(spark):
    rng = random.Random(5)
    words = ["Hello", "don't", "naïve", "été,", "x" * 90, "<|endoftext|>", "12,5", "日本語", "a\x1cb", "é", " y"]
    texts = [None, "", " \n ", "word " * 5000] + [rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=rng.choice([1, 30, 700]))) for _ in range(150)]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 1)]
    got = packed_documents(spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(3)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs, bins = defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: r.piece):
        assert r.start == len(docs[r.doc_id]) and r.length == len(r.ids) <= 2048
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        docs[r.doc_id] += r.ids
        bins[r.sequence_id].append((r.offset, r.length))
    assert docs == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t, _ in rows}
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(bins) <= sum(map(len, docs.values())) // 2048 + 2


def test_empty_table(spark):
    assert packed_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
