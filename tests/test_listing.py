import pytest

from sparklake.plans import listing
from tests.compare import assert_same, duck

EXACT = [
    (listing.storage_by_bucket_class, listing.STORAGE_BY_BUCKET_CLASS_SQL),
    (listing.largest_objects_per_bucket, listing.LARGEST_OBJECTS_PER_BUCKET_SQL),
    (listing.key_hygiene_audit, listing.KEY_HYGIENE_AUDIT_SQL),
    (listing.listing_bytes_check, listing.LISTING_BYTES_CHECK_SQL),
    (listing.stale_mirror_objects, listing.STALE_MIRROR_OBJECTS_SQL),
    (listing.mirror_listing_audit, listing.MIRROR_LISTING_AUDIT_SQL),
    (listing.target_encryption_audit, listing.TARGET_ENCRYPTION_AUDIT_SQL),
    (listing.duplicate_blob_content, listing.DUPLICATE_BLOB_CONTENT_SQL),
    (listing.copy_parts_commit_audit, listing.COPY_PARTS_COMMIT_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_keys_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = dict(duck(tables).execute(
        "SELECT bucket, count(DISTINCT object_key) FROM source_objects GROUP BY 1").fetchall())
    got = {r.bucket: r.approx_keys for r in listing.distinct_keys_per_bucket_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= 0.05 * n, (b, got[b], n)


def test_key_flags_on_made_up_keys(spark):
    rows = [
        (1, "b", "a/_hidden"), (2, "b", "a/.x/"), (3, "b", "plain/key.csv"), (4, "b", "a//b"),
        (5, "b", "a b"), (6, "b", "café"), (7, "b", "dir/"), (8, "b", "k" * 513), (9, "b", "é" * 257),
    ]
    df = spark.createDataFrame(rows, "object_id long, bucket string, object_key string")
    got = {r.object_id: r for r in listing.key_flags(df).collect()}
    assert 3 not in got
    assert got[1].hidden_name and got[2].hidden_name and got[2].placeholder
    assert got[4].double_slash and got[5].has_space and got[6].non_ascii
    assert got[7].placeholder and got[8].long_key and got[9].long_key and got[9].non_ascii
