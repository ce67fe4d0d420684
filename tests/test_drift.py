import pytest
from pyspark.sql import functions as F

from sparklake.plans import drift, listing
from sparklake.sources.tables import read_table
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_drift_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(drift.mirror_drift_by_folder(spark, tables), duck(tables), drift.MIRROR_DRIFT_BY_FOLDER_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_narrowed_join_finds_every_difference(spark, request, which, scratch):
    tables = request.getfixturevalue(which)
    objects = read_table(spark, tables, "source_objects").select("object_id", "bucket", "object_key", "size")
    found = drift.mirror_differences(objects, read_table(spark, tables, "target_objects"), scratch)
    assert_same(found, duck(tables), listing.MIRROR_LISTING_AUDIT_SQL)


def test_only_folders_that_differ_are_named(spark):
    rows = [(f"d{i % 50}/{'x/' * (i % 3)}k{i}", i) for i in range(3000)] + [("top", 1), ("none/a", None)]
    left = spark.createDataFrame(rows + rows[:100], "key string, size long")  # repeats change nothing
    named = lambda right: {r.folder for r in drift.differing_folders(left, right).collect()}
    ids = lambda *folders: {spark.range(1).select(F.xxhash64(F.lit(f))).first()[0] for f in folders}
    assert named(left) == set()
    assert named(left.where("key <> 'd7/x/k7'")) == ids("d7/x/")
    assert named(left.withColumn("size", F.expr("if(key = 'top', 2, size)"))) == ids("")
    # two sizes that change places, and a null that becomes a number
    swapped = left.withColumn("size", F.expr("CASE key WHEN 'd0/k0' THEN 150 WHEN 'd0/k150' THEN 0 ELSE coalesce(size, 5) END"))
    assert named(swapped) == ids("d0/", "none/")
    assert named(left.limit(0)) == {r[0] for r in left.select(drift.folder_id(F.col("key"))).distinct().collect()}
