import pytest

from sparklake.plans import copylog
from tests.compare import assert_same, duck

EXACT = [
    (copylog.copy_daily_status, copylog.COPY_DAILY_STATUS_SQL),
    (copylog.copy_failures_by_message, copylog.COPY_FAILURES_BY_MESSAGE_SQL),
    (copylog.copy_throughput_by_band, copylog.COPY_THROUGHPUT_BY_BAND_SQL),
    (copylog.invocation_budget_check, copylog.INVOCATION_BUDGET_CHECK_SQL),
    (copylog.log_arrival_lateness, copylog.LOG_ARRIVAL_LATENESS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def _ranks_ok(values, q, got, n):
    lo = max(1, int(q * n - 0.01 * n) )
    hi = min(n, -int(-(q * n + 0.01 * n) // 1))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(lo - 1 <= r <= hi + 1 for r in ranks)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_time_percentiles_within_rank_bounds(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck(tables)
    rows = con.execute(
        "SELECT bucket_name, list(execution_time ORDER BY execution_time) FROM "
        "(SELECT DISTINCT * FROM copy_log WHERE bucket_name IS NOT NULL AND execution_time IS NOT NULL) GROUP BY 1"
    ).fetchall()
    exact = {b: v for b, v in rows}
    got = copylog.copy_time_percentiles_approx(spark, tables).collect()
    assert {r.bucket_name for r in got} == set(exact)
    for r in got:
        values = exact[r.bucket_name]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _ranks_ok(values, q, v, len(values)), (r.bucket_name, q, v)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_targets_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = dict(duck(tables).execute(
        "SELECT CAST(logged_at AS DATE), count(DISTINCT (bucket_name, object_name)) FROM copy_log "
        "WHERE status LIKE 'COPY_SUCCESS%' GROUP BY 1"
    ).fetchall())
    got = {r.day: r.approx_targets for r in copylog.distinct_targets_daily_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


MERGES = [
    (copylog.copy_log_dedup, copylog.COPY_LOG_DEDUP_SQL),
    (copylog.mirror_state_merge, copylog.MIRROR_STATE_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", MERGES, ids=[j.__name__ for j, _ in MERGES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_merges_match_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_merges_survive_stops_and_repeats(spark, sf001, scratch):
    """Loading the first months, loading them again (a restart), then all
    months ends equal to one clean pass, in both merge targets."""
    from pyspark.sql import functions as F

    log = copylog.load_log(spark, sf001)
    half = log.where(F.col("received_at") < F.lit("2026-04-01").cast("timestamp_ntz"))
    for merge, sql, name in ((copylog.load_once, copylog.COPY_LOG_DEDUP_SQL, "dedup"),
                             (copylog.mirror_state, copylog.MIRROR_STATE_MERGE_SQL, "state")):
        target = f"{scratch}/{name}"
        merge(spark, half, target, "yyyy-MM")
        merge(spark, half, target, "yyyy-MM")
        assert_same(merge(spark, log, target, "yyyy-MM"), duck(sf001), sql)
