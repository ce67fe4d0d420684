import datetime as dt

import pytest
from sparklake.plans import manifests as m
from tests import manifest_rules as ref
from tests.compare import duck

TS = dt.datetime(2026, 3, 5, 10, 0, 0)


def manifests_of(tables):
    return duck(tables).execute("SELECT DISTINCT manifest_id, received_at, caller, payload FROM copy_manifests").fetchall()


def expected_requests(tables):
    out = []
    for mid, received, caller, payload in manifests_of(tables):
        if not ref.errors(payload):
            for r in ref.resolve(mid, payload, TS):
                r["received_at"] = received
                out.append(r)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validate_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r.manifest_id: r for r in m.validate_copy_manifests(spark, tables).collect()}
    rows = manifests_of(tables)
    assert len(got) == len(rows)
    for mid, _, _, payload in rows:
        exp = ref.errors(payload)
        r = got[mid]
        assert [(e.path, e.rule) for e in r.errors] == exp, (mid, payload[:300])
        assert r.valid == (not exp) and r.error_count == len(exp)


def test_validate_made_up_payloads(spark):
    cases = [
        '{"objects": [{"source_uri": "gs://a/b", "target_uri": "s3://c/d", "chunk_size": 1024.0, "extra": 1}]}',
        '{"objects": []}', "{}", "[1]", '{"objects": [1, {"source_uri": 5}]}', '{"objects": [{"x"',
        '{"objects": [{"source_uri": "a", "target_uri": "b", "checksum": true, "chunk_size": "1024", '
        '"kms_key_arn": null, "max_workers": 2.5}], "defaults": {"chunk_size": 0, "checksum": "yes"}}',
        '{"objects": [{"source_uri": "a", "target_uri": "b"}], "defaults": []}',
        '{"objects": [{"source_uri": "a", "target_uri": "b", "chunk_size": 1e20}]}',
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(cases)], "manifest_id long, payload string")
    got = {r.manifest_id: [(e.path, e.rule) for e in r.errors] for r in m.validate(df).collect()}
    for i, p in enumerate(cases):
        assert got[i] == ref.errors(p), p


REQ_COLS = m.REQUEST_COLUMNS


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_resolve_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    exp = sorted(tuple(r[c] for c in REQ_COLS) for r in expected_requests(tables))
    got = sorted(tuple(r[c] for c in REQ_COLS) for r in m.resolve_copy_requests(spark, tables).collect())
    assert got == exp


def _listing(tables):
    con = duck(tables)
    rows = con.execute("SELECT DISTINCT bucket, object_key, size, etag, updated_at, generation, object_id FROM source_objects").fetchall()
    best = {}
    for b, k, s, e, u, g, i in rows:
        if (b, k) not in best or (u, g, i) > best[(b, k)][2:]:
            best[(b, k)] = (s, e, u, g, i)
    return {k: v[:2] for k, v in best.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stat_plan_reconcile_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    listing = _listing(tables)
    targets = dict(((b, k), s) for b, k, s in duck(tables).execute("SELECT DISTINCT bucket, object_key, size FROM target_objects").fetchall())
    reqs = [r for r in expected_requests(tables) if r["error"] is None]
    stat_exp, plan_exp, rec_exp = [], [], []
    for r in reqs:
        hit = listing.get((r["source_bucket"], r["source_key"]))
        size, etag = hit if hit else (None, None)
        stat_exp.append((r["manifest_id"], r["seq"], r["source_bucket"], r["source_key"], hit is not None, size, etag))
        if hit is None:
            continue
        c = r["chunk_size"]
        if size < 5242880 or size <= c:
            plan_exp.append((r["manifest_id"], r["seq"], "whole", 1, 0, size - 1))
        elif c <= 0:
            plan_exp.append((r["manifest_id"], r["seq"], "error", None, None, None))
        else:
            n = -(-size // c)
            plan_exp += [(r["manifest_id"], r["seq"], "chunked", p, (p - 1) * c, min(p * c, size) - 1) for p in range(1, n + 1)]
        t = targets.get((r["target_bucket"], r["target_key"]))
        status = "COPY_FAILED" if t is None and (r["target_bucket"], r["target_key"]) not in targets else (
            "COPY_SUCCESS_SIZE_MATCHED" if t == size else "COPY_SUCCESS_SIZE_MISMATCHED")
        rec_exp.append((r["manifest_id"], r["seq"], size, t, status))
    key = lambda t: tuple((x is None, x) for x in t)
    assert sorted(map(tuple, m.stat_copy_sources(spark, tables).collect()), key=key) == sorted(stat_exp, key=key)
    assert sorted(map(tuple, m.plan_copy_parts(spark, tables).collect()), key=key) == sorted(plan_exp, key=key)
    assert sorted(map(tuple, m.reconcile_copy_sizes(spark, tables).collect()), key=key) == sorted(rec_exp, key=key)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_volume_and_repeats_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    vol = {}
    for mid, received, caller, payload in manifests_of(tables):
        k = (received.date(), caller)
        ok = not ref.errors(payload)
        a = vol.setdefault(k, [set(), 0, 0])
        a[0].add(mid)
        a[1] += ok
        a[2] += len(__import__("json").loads(payload)["objects"]) if ok else 0
    exp = sorted((k[0], k[1], len(a[0]), a[1], a[2]) for k, a in vol.items())
    got = sorted(tuple(r) for r in m.manifest_daily_volume(spark, tables).collect())
    assert got == exp
    groups = {}
    for r in expected_requests(tables):
        if r["error"] is None:
            groups.setdefault((r["target_bucket"], r["target_key"]), []).append(r)
    rep = []
    for (b, k), rs in groups.items():
        if len(rs) >= 2:
            last = max(rs, key=lambda r: (r["received_at"], r["manifest_id"], r["seq"]))
            rep.append((b, k, len(rs), len({(r["source_bucket"], r["source_key"]) for r in rs}),
                        last["manifest_id"], last["seq"], last["source_uri"]))
    assert sorted(tuple(r) for r in m.repeated_target_requests(spark, tables).collect()) == sorted(rep)


def test_plan_parts_table_of_sizes(spark):
    sizes = [(0, 67108864), (5242879, 1024), (5242880, 5242880), (5242880, 1024), (5242881, 5242880),
             (10485760, 5242880), (67108864, 67108864), (209715200, 67108864), (6000000, 0), (6000000, -5)]
    df = spark.createDataFrame([(1, i, True, s, c) for i, (s, c) in enumerate(sizes)],
                               "manifest_id long, seq int, exists boolean, size long, chunk_size long")
    got = {}
    for r in m.plan_parts(df).collect():
        got.setdefault(r.seq, []).append(r)
    counts = {s: len(v) for s, v in got.items()}
    assert counts == {0: 1, 1: 1, 2: 1, 3: 5120, 4: 2, 5: 2, 6: 1, 7: 4, 8: 1, 9: 1}
    assert got[0][0].end_byte == -1 and got[8][0].path == "error" and got[8][0].part_number is None
    for seq, rows in got.items():
        size = sizes[seq][0]
        if rows[0].path == "chunked":
            rows.sort(key=lambda r: r.part_number)
            assert rows[0].start_byte == 0 and rows[-1].end_byte == size - 1
            assert all(a.end_byte + 1 == b.start_byte for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_violation_summary_matches_brute_force(spark, request, which):
    import re
    tables = request.getfixturevalue(which)
    counts = {}
    for mid, _, _, payload in manifests_of(tables):
        for path, rule in ref.errors(payload):
            key = (rule, re.sub(r"/[0-9]+(?=/|$)", "/*", path))
            ids, n = counts.get(key, (set(), 0))
            ids.add(mid)
            counts[key] = (ids, n + 1)
    exp = sorted((k[0], k[1], len(v[0]), v[1]) for k, v in counts.items())
    assert sorted(tuple(r) for r in m.manifest_violation_summary(spark, tables).collect()) == exp


def test_payloads_are_checked_after_copies_are_dropped(spark, scratch):
    """A check inside the scan would run in one task per file, and again later."""
    rows = [(1, None, "cli", "{}")]
    spark.createDataFrame(rows, "manifest_id long, received_at timestamp_ntz, caller string, payload string").write.parquet(
        f"{scratch}/copy_manifests.parquet")
    plan = m.resolve(m.load_manifests(spark, scratch))._jdf.queryExecution().executedPlan().toString()
    assert "posexplode" in plan and "Filter (" not in plan.split("Exchange", 1)[1]
