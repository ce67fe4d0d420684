"""The trie against one built turn by turn, on conversations made up here."""

import hashlib
import random

import numpy as np
import pytest

from sparklake.llm.trie import centroid_sums, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node int"


def brute(rows, more=()):
    convs = {c: [] for c in more}
    for c, turn, role, text, _ in rows:
        if c is not None:
            convs.setdefault(c, []).append((-1 if turn is None else turn, role or "", text or ""))
    nodes = {}
    for c, turns in convs.items():
        turns = tuple(t[1:] for t in sorted(turns))
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append((c, len(turns) == d))
    kids, leaves, saved = {}, {}, {}
    for node in sorted(nodes, key=len, reverse=True):
        kids.setdefault(node, 0)
        leaves[node] = leaves.get(node, 0) or 1
        saved[node] = saved.get(node, 0) + (len(nodes[node]) - 1) * len(node[-1][1] if node else "")
        if node:
            kids[node[:-1]] = kids.get(node[:-1], 0) + 1
            leaves[node[:-1]] = leaves.get(node[:-1], 0) + leaves[node]
            saved[node[:-1]] = saved.get(node[:-1], 0) + saved[node]
    low = lambda n: min(c for c, _ in nodes[n])
    ends = lambda n: hashlib.sha256(",".join(str(c) for c, end in sorted(nodes[n]) if end).encode()).hexdigest()
    return sorted((low(n), len(n), low(n[:-1]) if n else -1, len(nodes[n]), kids[n], leaves[n], saved[n], ends(n)) for n in nodes)


def told(df):
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted(tuple(-1 if r[c] is None else r[c] for c in names) for r in df.collect())


def made_up(seed):
    rng = random.Random(seed)
    rows = []
    for c in range(120):
        for turn in range(rng.choice([1, 2, 5, 9])):
            text = rng.choice(["yes", "no", "é" * 3, "", None]) if rng.random() < 0.8 else f"{c}"
            rows.append((c * 3 - 30, None if rng.random() < 0.05 else turn, rng.choice(["user", None, ""]), text, 0))
    rows += [(500, t, "user", "on and on " * 20 if t % 50 == 0 else "a", 0) for t in range(700)]
    rows += [(501, t, "user", "on and on " * 20 if t % 50 == 0 else "a", 0) for t in range(400)]
    rows += [(None, 1, "user", "x", 0)] + rows[:9]  # repeated rows are repeated turns
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("most", [500_000, 150])
def test_nodes_equal_a_trie_built_turn_by_turn(spark, monkeypatch, most):
    monkeypatch.setattr("sparklake.llm.trie.BLOCK", 64)
    monkeypatch.setattr("sparklake.llm.trie.CHUNK", 7)
    rows, silent = made_up(most), [7000, 7001, 500]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in silent], "conv_id long"), most)
    assert told(got) == brute(rows, silent)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    assert told(prefix_trie(spark.createDataFrame([(3, None, None, None, 1)], SCHEMA))) == brute([(3, None, None, None, 1)])


def test_centroid_sums_equal_sums_along_all_paths():
    rng = np.random.default_rng(3)
    for n, reach in ((1, 1), (400, 1), (400, 3), (400, 400)):  # a chain, near chains, a bush
        parent = np.array([-1] + [rng.integers(max(0, i - reach), i) for i in range(1, n)])
        if n > 9:
            parent[n // 2] = -1
        values = rng.integers(-5, 9, (n, 2))
        want, weight = values.copy(), np.ones(n, np.int64)
        for i in range(n - 1, 0, -1):
            if parent[i] >= 0:
                want[parent[i]] += want[i]
                weight[parent[i]] += weight[i]
        assert (centroid_sums(parent, weight, values) == want).all()
