import datetime as dt

from sparklake.plans import master, synth


def test_publications_replace_the_table_and_skip_equal_files(spark, scratch, monkeypatch):
    flow = master.CustomerMaster(spark, scratch, "master-test-db")
    made = lambda n, seed, files: synth.generate_customers(spark, n, seed, dt.date(2026, 1, 1), partitions=files)
    # equal data again, other data, fewer files, more files
    for run, (n, seed, files, published) in enumerate([(90, 1, 3, True), (90, 1, 3, False), (90, 2, 3, True), (20, 2, 1, True), (70, 2, 2, True)]):
        assert flow.run(made(n, seed, files), f"run-{run}") == (n, published)
        assert sorted(spark.table("master_test_db.customer").collect()) == sorted(made(n, seed, files).collect())


def test_job_counts_every_run(spark, sf0001):
    rows = master.publish_customer_master(spark, sf0001).collect()
    n = spark.read.parquet(f"{sf0001}/customer.parquet").count()
    assert [tuple(r) for r in rows] == [(1, n, True), (2, n, False), (3, n, True)]
