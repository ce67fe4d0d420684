"""The pivot join against a comparison of every pair, on texts made up here."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sparklake.llm.jaccard import COUNTER_BITS, describe_sets, jaccard_groups, region_links, shingle_sets, without_near_duplicates
from sparklake.llm.textscan import buffers, word_hashes, words

SCHEMA = "doc_id long, text string, n long"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def brute(rows):
    sets = [shingles(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    low = {}
    for (d, _, _), g in zip(rows, group):
        low[g] = min(low.get(g, d), d)
    return {(d, len(s), low[g]) for (d, _, _), s, g in zip(rows, sets, group)}


def corpus(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    bases = [[rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 40, 120]))] for _ in range(25)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "a b c d e", "x " * 3000]
    for base in bases + bases[:3] * 15:
        for _ in range(3):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
    rng.shuffle(texts)
    return [(i, t, 7) for i, t in enumerate(texts)]


@pytest.mark.parametrize("limit", [20_000, 12])
def test_groups_equal_a_comparison_of_all_pairs(spark, limit):
    rows = corpus(limit)
    got = jaccard_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), region_docs=limit)
    assert {(r.doc, r.n, r.component) for r in got.collect()} == brute(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "a b c d e f", 0)] * 3 + [(1, "other text here", 0), (None, "a b c d e f", 0), (None, None, 0)]
    got = jaccard_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert sorted(r.component for r in got)[:5] == [1] * 5
    assert jaccard_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_that_share_an_id_survive_unless_similar(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=30)) for _ in range(300)]
    rows = [(None, t, i) for i, t in enumerate(texts[:200])] + [(5, t, 0) for t in texts[200:]]
    rows += [(None, texts[0] + " and more", 0), (9, texts[250].upper(), 0), (None, None, 1), (None, "", 2), (7, " \t", 3)]
    kept = without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    found = sorted(r.text or "" for r in kept)
    # of the pair with another last word the one with the smaller hash stays, as both lack an id
    near = {texts[0], texts[0] + " and more"}
    assert len(near & set(found)) == 1
    assert sorted(set(found) - near) == sorted({*texts[1:], "", " \t"})
    assert len(found) == 302 and without_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_group_of_near_copies_gets_one_link_per_joined_document():
    rng = random.Random(8)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(200):
        text = list(base)
        for _ in range(rng.randrange(8)):
            text[rng.randrange(100)] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(text), 0))
    found = shingle_sets(pa.array([t for _, t, _ in rows]), 5)
    links = region_links(np.arange(200), found.codes, found.bounds, 80)
    group = list(range(200))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    expected = {d: low for d, _, low in brute(rows)}
    assert group == [expected[i] for i in range(200)]
    assert len(links) == 200 - len(set(group))


def test_shingles_of_common_words_are_not_rare_when_all_slots_are_full(spark):
    text = "of the and to in is it was for on that by at as zyx"
    counts = np.full((2, 1 << COUNTER_BITS), 5000)
    data, bounds = buffers(pa.array([text]))
    start, end, _ = words(data, bounds)
    slots = (word_hashes(data, start, end, lower=True) >> np.uint64(64 - COUNTER_BITS)).astype(int)
    counts[1, slots[:-1]] = 10**8
    docs = spark.createDataFrame([(1, 2, text)], "doc long, twin long, text string")
    rare = describe_sets(docs, counts, 5, 80).first().rare
    last = shingle_sets(pa.array(["that by at as zyx", "on that by at as"]), 5).codes.view(np.int64)
    assert last[0] in rare and last[1] not in rare[:1]
