import pytest
from pyspark.sql import functions as F

from sparklake.plans import epidemiology as epi
from sparklake.sources.tables import read_table
from tests.compare import assert_same, duck

EXACT = [
    (epi.epidemiology_rolling_average, epi.EPIDEMIOLOGY_ROLLING_AVERAGE_SQL),
    (epi.epidemiology_cumulative_check, epi.EPIDEMIOLOGY_CUMULATIVE_CHECK_SQL),
    (epi.epidemiology_country_rollup, epi.EPIDEMIOLOGY_COUNTRY_ROLLUP_SQL),
    (epi.epidemiology_top_locations, epi.EPIDEMIOLOGY_TOP_LOCATIONS_SQL),
    (epi.epidemiology_weekly_growth, epi.EPIDEMIOLOGY_WEEKLY_GROWTH_SQL),
    (epi.epidemiology_late_restatements, epi.EPIDEMIOLOGY_LATE_RESTATEMENTS_SQL),
    (epi.epidemiology_upsert_merge, epi.EPIDEMIOLOGY_UPSERT_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_case_quantiles_within_rank_bounds(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = duck(tables).execute(
        "SELECT country_code, list(new_confirmed ORDER BY new_confirmed) FROM epidemiology "
        "WHERE new_confirmed IS NOT NULL GROUP BY 1"
    ).fetchall()
    exact = dict(rows)
    got = epi.epidemiology_case_quantiles_approx(spark, tables).collect()
    assert {r.country_code for r in got} == set(exact)
    for r in got:
        values = exact[r.country_code]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(int(lo) <= rk <= -int(-hi // 1) for rk in ranks), (r.country_code, q, v)


def test_upsert_rerun_and_resume(spark, sf001, scratch):
    """Merging monthly batches, stopping half way, rerunning and merging a
    batch twice ends with the same table as one clean pass."""
    data = read_table(spark, sf001, "epidemiology")
    target = f"{scratch}/epi"
    first_half = data.where(F.col("last_updated") < F.lit("2026-07-01").cast("timestamp_ntz"))
    epi.upsert_batches(spark, first_half, target, "yyyy-MM")
    n_versions = len(epi.VersionedTable(spark, target).ledger())
    again = epi.upsert_batches(spark, first_half, target, "yyyy-MM")
    assert len(epi.VersionedTable(spark, target).ledger()) == n_versions
    final = epi.upsert_batches(spark, data, target, "yyyy-MM")
    assert_same(final, duck(sf001), epi.EPIDEMIOLOGY_UPSERT_MERGE_SQL)
