"""The mix against a plain statement of its targets, on texts made up here."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sparklake.llm.mixing import draw_blocks, mix_documents, mixture_shares, permuted

SCHEMA = "doc_id long, text string, source string, size long"


def corpus():
    rng = random.Random(9)
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(rng.choice([0, 1, 40, 700]))), rng.choice(["a", "a", "a", "b", "é", "Z", None]), 5) for i in range(300)]
    return rows + [(900, None, "a", 1), (901, "one two", "empty?", 1), (None, "three", "b", 1)] + [(902, "same row here", "b", 1)] * 3


def expected(rows):
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), 1.5 * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return sizes, target


def test_sources_reach_their_targets(spark, tmp_path):
    rows = corpus()
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    sizes, target = expected(rows)
    got = mixture_shares(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.size) for r in got) == sorted((d or 0, len((t or "").split())) for d, t, _, _ in rows)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    source, taken = {d: s for d, _, s, _ in rows}, Counter()
    for r in got:
        s = source[r.doc_id]
        taken[s] += r.taken
        assert r.source_size == sizes[s] and abs(r.target - target[s]) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(map(str, got)) == sorted(map(str, mixture_shares(spark, str(tmp_path)).collect()))


def test_mixed_documents_hold_the_words_taken(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    words, taken = {d: (t or "").split() for d, t, _, _ in rows}, defaultdict(int)
    for r in mix_documents(docs, 100).collect():
        mine = r.text.split()
        taken[r.source] += len(mine)
        assert mine and not Counter(mine) - Counter(words[r.doc_id]) and r.asDict().keys() == set(docs.columns)
    _, target = expected(rows)
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert mix_documents(spark.createDataFrame([], SCHEMA), 100).count() == 0


def test_permutations_are_whole_and_differ_by_key(spark):
    seen = set()
    for size in (1, 2, 3, 7, 64, 65, 101, 256, 257, 5003):
        rows = spark.range(size).select(*[permuted(F.col("id"), F.lit(size), F.lit(k)).alias(f"k{k}") for k in (1, 2)]).collect()
        for order in zip(*rows):
            assert sorted(order) == list(range(size))
            if size > 60:
                steps = Counter((b - a) % size for a, b in zip(order, order[1:]))
                assert order not in seen and steps.most_common(1)[0][1] < 0.2 * size
                seen.add(order)


def test_every_shard_holds_the_target_proportions(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 30)), rng.choice("aaabc"), 5) for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_documents(docs, 4, shard="shard").collect()
    assert sorted((r.doc_id, r.text) for r in mixed) == sorted((r.doc_id, r.text) for r in mix_documents(docs, 4).collect())
    _, target = expected(rows)
    shards = defaultdict(Counter)
    for r in mixed:
        shards[r.shard][r.source] += len(r.text.split())
    assert len(shards) == -(-sum(-(-t // 4) for t in target.values()) // 4096) > 5
    for words in shards.values():
        assert all(abs(words[s] / sum(words.values()) - t / sum(target.values())) < 0.05 for s, t in target.items())


def test_slots_are_spread_after_the_last_join(spark):
    """Until then they are few rows; spread ones must not be a join's small side."""
    targets = spark.createDataFrame([(0, 10**6, 10.0**6)], "place long, source_size long, target double")
    plan = draw_blocks(targets, 64)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Generate") < plan.index("Join")
