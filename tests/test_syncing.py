import pytest
from pyspark.sql import functions as F

from sparklake.plans import listing, manifests, syncing
from sparklake.sources.tables import read_table
from tests.compare import assert_same, duck


def check_laws(plan, limit):
    costs = {}
    for r in plan:
        if r.manifest_no is not None:
            costs.setdefault(r.manifest_no, []).append(r.estimated_ms)
    assert all(sum(c) <= limit for c in costs.values())
    assert len(costs) <= 2 * sum(map(sum, costs.values())) / limit + 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_manifests_cover_all_outdated_objects_within_the_limit(spark, request, which):
    tables = request.getfixturevalue(which)
    objects = listing.sources(spark, tables, "bucket", "object_key", "size", "updated_at")
    for limit, lot in ((syncing.TIME_LIMIT_MS, syncing.LOT), (syncing.TIME_LIMIT_MS, 7)):
        plan = syncing.sync_manifests(objects, read_table(spark, tables, "target_objects"), limit, lot).cache()
        check_laws(plan.collect(), limit)
        fixed = plan.select("object_id", F.col("manifest_no").isNull().alias("left_out"), "source_uri", "target_uri", "estimated_ms")
        assert_same(fixed, duck(tables), syncing.OUTDATED_OBJECTS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_copier_reads_the_exact_objects_from_the_payloads(spark, request, which):
    tables = request.getfixturevalue(which)
    plan = syncing.build_sync_manifests(spark, tables).cache()
    built = syncing.payloads(plan).select("manifest_id", F.lit("scheduler").alias("caller"), F.current_timestamp().cast("timestamp_ntz").alias("received_at"), "payload")
    assert manifests.validate(built).where(~F.col("valid")).isEmpty()
    read = sorted((r.source_bucket, r.source_key, r.target_key) for r in manifests.resolve(built).collect())
    objects = listing.sources(spark, tables, "bucket", "object_key").join(plan.where("manifest_no is not null"), "object_id")
    key = listing.mirror_key(F.col("bucket"), F.col("object_key"))
    assert read == sorted(tuple(r) for r in objects.select("bucket", "object_key", key).collect())


def test_no_row_crosses_into_a_full_manifest(spark):
    costs = [900, 1, 899, 450, 450, 1000, 1000, 1, 999, 500]
    df = spark.createDataFrame(list(enumerate(costs)), "object_id long, estimated_ms long")
    for lot in (1, 100):
        check_laws(syncing.numbered(df, "estimated_ms", 1000, lot).collect(), 1000)
    assert syncing.numbered(df.limit(0), "estimated_ms", 1000).count() == 0
