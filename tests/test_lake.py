import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from sparklake.functions.times import ntz
from sparklake.plans import lake, saved
from tests import lake_rules as ref
from tests.compare import assert_same, duck


def listing(tables):
    return duck(tables).execute("SELECT path, size, modified_at, content FROM lake_files").fetchall()


def parsed(tables):
    out = []
    for path, size, modified, content, c in ref.data_files(listing(tables)):
        recs = ref.records(content)
        out.append((path, c, recs))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_discover_tables_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(lake.discover_lake_tables(spark, tables), duck(tables), lake.DISCOVER_LAKE_TABLES_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_partitions_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    exp = {}
    for path, c, recs in parsed(tables):
        if c["partition"]:
            a = exp.setdefault((c["table"], c["partition"]), [0, 0])
            a[0] += 1
            a[1] += max(len(recs) - 1, 0)
    got = {(r.table_name, r.partition): [r.file_count, r.data_rows] for r in lake.discover_lake_partitions(spark, tables).collect()}
    assert got == exp


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_infer_schema_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    values = {}
    for path, c, recs in parsed(tables):
        for k, v in zip(c["keys"], c["values"]):
            values.setdefault((c["table"], k), []).append(v)
        if not recs:
            continue
        header = recs[0][1]
        for name in header:
            values.setdefault((c["table"], name), [])
        for _, fields in recs[1:]:
            for name in header:
                values[(c["table"], name)].append(ref.value(header, fields, name))
    exp = {k: ref.infer(v) for k, v in values.items()}
    got = {(r.table_name, r.column_name): r.data_type for r in lake.infer_lake_schema(spark, tables).collect()}
    assert got == exp


def _customer_checks(tables):
    valid, bad = [], []
    for path, c, recs in parsed(tables):
        if c["table"] != "customer" or not recs:
            continue
        header = recs[0][1]
        for line, fields in recs[1:]:
            get = lambda n: ref.value(header, fields, n)
            dob = get("dob")
            dob_ok = dob is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?", dob) and ref.fits(dob[:10], "date")
            if len(fields) != len(header):
                bad.append((path, line, "field_count"))
            elif not (get("id") is not None and ref.fits(get("id"), "bigint")):
                bad.append((path, line, "bad_id"))
            elif not dob_ok:
                bad.append((path, line, "bad_dob"))
            else:
                valid.append((path, line, int(get("id")), get("first_name"), get("last_name"),
                               dt.date.fromisoformat(dob[:10]), get("citizenship"), get("marital_status")))
    return valid, bad


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_customer_scan_and_quarantine_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    valid, bad = _customer_checks(tables)
    got_valid = sorted(tuple(r) for r in lake.customer_csv_scan(spark, tables).collect())
    assert got_valid == sorted(valid)
    got_bad = sorted(tuple(r) for r in lake.customer_quarantine(spark, tables).collect())
    assert got_bad == sorted(bad)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    valid, _ = _customer_checks(tables)
    counts = {}
    for row in valid:
        dob = row[5]
        age = 2026 - dob.year - (1 if (dob.month, dob.day) > (1, 1) else 0)
        band = "65+" if age >= 65 else "45-64" if age >= 45 else "30-44" if age >= 30 else "18-29" if age >= 18 else None
        for dim, v in (("citizenship", row[6]), ("marital_status", row[7]), ("age_band", band)):
            counts[(dim, v)] = counts.get((dim, v), 0) + 1
    got = {(r.dimension, r.value): (r.n, r.share) for r in lake.customer_profile(spark, tables).collect()}
    assert set(got) == set(counts)
    for k, n in counts.items():
        assert got[k][0] == n and abs(got[k][1] - n / len(valid)) < 1e-12


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_combine_customers_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    exp = []
    for path, c, recs in parsed(tables):
        if c["table"] != "customer" or not recs:
            continue
        header = recs[0][1]
        for line, fields in recs[1:]:
            get = lambda n: ref.value(header, fields, n)
            dob = get("dob")
            ts = dt.datetime.fromisoformat(dob) if dob is not None else None
            opt = get("email_opt_in")
            exp.append((path, line, get("id"), get("first_name"), get("last_name"), ts, get("citizenship"),
                        get("marital_status"), None if opt is None else opt.lower() == "true"))
    got = [tuple(r) for r in lake.combine_customer_files(spark, tables).collect()]
    key = lambda t: (t[0], t[1])
    assert sorted(got, key=key) == sorted(exp, key=key)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_account_range_scan_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    exp = []
    for path, c, recs in parsed(tables):
        if c["table"] != "account" or "load_date" not in c["keys"] or not recs:
            continue
        d = c["values"][c["keys"].index("load_date")]
        if not ref.fits(d, "date") or not ("2026-03-01" <= d <= "2026-03-31"):
            continue
        header = recs[0][1]
        for line, fields in recs[1:]:
            get = lambda n: ref.value(header, fields, n)
            ok = len(fields) == len(header)
            for n, t in (("account_id", "bigint"), ("customer_id", "bigint"), ("opened_on", "date"), ("balance", "double")):
                ok = ok and (get(n) is None or ref.fits(get(n), t))
            if ok:
                exp.append((path, line, dt.date.fromisoformat(d),
                            None if get("account_id") is None else int(get("account_id")),
                            None if get("customer_id") is None else int(get("customer_id")),
                            None if get("opened_on") is None else dt.date.fromisoformat(get("opened_on")),
                            None if get("balance") is None else float(get("balance")), get("status")))
    got = sorted(tuple(r) for r in lake.account_partition_scan(spark, tables).collect())
    assert got == sorted(exp)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_crawl_and_saved_count_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    exp = {}
    for path, c, recs in sorted(parsed(tables)):
        e = exp.setdefault(c["table"], dict(files=0, rows=0, columns=[], keys=[]))
        e["files"] += 1
        e["rows"] += max(len(recs) - 1, 0)
        for n in (recs[0][1] if recs else []):
            if n not in e["columns"]:
                e["columns"].append(n)
        for k in c["keys"]:
            if k not in e["keys"]:
                e["keys"].append(k)
    got = {r.table_name: r for r in lake.lake_crawl(spark, tables).collect()}
    assert set(got) == set(exp)
    for t, e in exp.items():
        r = got[t]
        assert (r.file_count, r.data_rows, list(r.columns), list(r.partition_keys)) == (e["files"], e["rows"], e["columns"], e["keys"])
        assert r.location == ref.ROOT + t + "/"
    assert [tuple(r) for r in saved.customer_record_count(spark, tables).collect()] == [(exp["customer"]["rows"],)]


def test_incremental_crawl_keeps_partitions_and_reruns_cleanly(spark, sf001, scratch):
    from pyspark.sql import functions as F
    files = lake.lake_listing(spark, sf001)
    crawler = lake.LakeCrawler(spark, f"{scratch}/crawl", "test-incremental-db")
    crawler.crawl(files.where(F.col("modified_at") < ntz(dt.datetime(2026, 7, 1))), "a1")
    first = {(r.table_name, r.partition) for r in crawler.partitions().collect()}
    crawler.crawl(files, "a2")
    crawler.crawl(files, "a2")
    final = sorted(tuple(r) for r in crawler.partitions().collect())
    assert first <= {(t, p) for t, p, _, _ in final}
    assert final == sorted(tuple(r) for r in lake.discover_lake_partitions(spark, sf001).collect())
    n = spark.table("test_incremental_db.account").count()
    assert n == sum(r.data_rows for r in crawler.summary().collect() if r.table_name == "account")


def test_saved_query_failures_are_isolated(spark, sf001, scratch):
    """A query that fails while running (an invalid cast under ANSI) and one
    that names a missing table both fail alone; the current database is
    restored."""
    from pyspark.sql import functions as F
    crawler = lake.LakeCrawler(spark, f"{scratch}/crawl", "isolation-db")
    crawler.crawl(lake.lake_listing(spark, sf001).where(F.col("path").contains("/customer/")), "c1")
    rows = [
        (1, "ok", "w", "isolation-db", "SELECT count(*) AS n FROM customer;", None),
        (2, "bad-cast", "w", "isolation-db", "SELECT CAST(first_name AS INT) FROM customer", None),
        (3, "missing", None, "isolation-db", "SELECT * FROM nowhere", None),
    ]
    queries = spark.createDataFrame(rows, "query_id long, name string, workgroup string, database_name string, "
                                          "query_text string, created_at timestamp_ntz")
    before = spark.catalog.currentDatabase()
    got = {r.query_id: (r.status, r.result_rows) for r in saved.run_all(spark, queries, f"{scratch}/out", "r1").collect()}
    assert got[1][0] == "SUCCEEDED" and got[1][1] == 1
    assert got[2] == ("FAILED", None) and got[3] == ("FAILED", None)
    assert spark.catalog.currentDatabase() == before


def test_crawled_types_equal_full_inference(spark, sf001, scratch):
    files = lake.lake_listing(spark, sf001)
    crawler = lake.LakeCrawler(spark, f"{scratch}/crawl", "types-db")
    crawler.crawl(files.where(F.col("modified_at") < ntz(dt.datetime(2026, 7, 1))), "a1")
    crawler.crawl(files, "a2")
    inferred = {(r.table_name, r.column_name): r.data_type for r in lake.infer_lake_schema(spark, sf001).collect()}
    ddl = {"timestamp_ntz": "timestamp"}
    for table in {t for t, _ in inferred}:
        for f in spark.table(f"types_db.{table}").schema.fields:
            assert ddl.get(f.dataType.simpleString(), f.dataType.simpleString()) == inferred[(table, f.name)], (table, f.name)


def made_up_files(spark, files):
    """A listing of files made up for the test: (path below the root, day, text)."""
    rows = [(ref.ROOT + path, len(text), dt.datetime(2026, 1, day), text) for path, day, text in files]
    return spark.createDataFrame(rows, "path string, size long, modified_at timestamp_ntz, content string")


def test_crawl_registers_tables_beside_awkward_files(spark, scratch):
    files = made_up_files(spark, [
        ("hollow/a.csv", 1, ""),
        ("hollow_days/day=2026-01-01/a.csv", 1, ""),
        ("cases/a.csv", 1, "id,ID,line\n1,x,7\n"),
        ("blank/a.csv", 1, "id,,path\n1,y,p\n"),
        ("odd-name/n=1/a.csv", 1, "v\n5\n"),
        ("odd-name/n=x/a.csv", 1, ""),
    ])
    crawler = lake.LakeCrawler(spark, f"{scratch}/crawl", "awkward-db")
    got = {r.table_name: (r.file_count, r.data_rows, r.columns, r.partition_keys) for r in crawler.crawl(files, "c1").collect()}
    assert got == {
        "hollow": (1, 0, [], []),
        "hollow_days": (1, 0, [], ["day"]),
        "cases": (1, 1, ["id", "ID", "line"], []),
        "blank": (1, 1, ["id", "", "path"], []),
        "odd-name": (2, 1, ["v"], ["n"]),
    }
    assert [r.asDict() for r in spark.table("awkward_db.cases").collect()] == [{"id": 1, "ID_2": "x", "line": 7}]
    assert [r.asDict() for r in spark.table("awkward_db.blank").collect()] == [{"id": 1, "column": "y", "path": "p"}]
    assert [r.asDict() for r in spark.table("awkward_db.odd_name").collect()] == [{"v": 5, "n": "1"}]


def test_later_crawls_write_only_what_changed(spark, scratch):
    first = [("flat/a.csv", 1, "v\n1\n2\n"), ("days/d=1/a.csv", 1, "v\n1\n"), ("days/d=2/a.csv", 1, "v\n2\n")]
    crawler = lake.LakeCrawler(spark, f"{scratch}/crawl", "later-db")
    crawler.crawl(made_up_files(spark, first), "c1")

    def rows(table):
        return sorted(tuple(r) for r in spark.table(f"later_db.{table}").collect())

    def written(table):
        return set(spark.table(f"later_db.{table}").inputFiles())

    before = written("flat"), written("days")
    second = first + [("flat/b.csv", 2, "v\n3\n"), ("days/d=1/b.csv", 2, "v\n5\n")]
    crawler.crawl(made_up_files(spark, second), "c2")
    assert rows("flat") == [(1,), (2,), (3,)] and rows("days") == [(1, 1), (2, 2), (5, 1)]
    assert before[0] < written("flat") and before[1] < written("days")

    emptied = [("flat/a.csv", 3, "v\n9\n"), *second[1:2], ("days/d=2/a.csv", 3, "v\n"), *second[3:]]
    crawler.crawl(made_up_files(spark, emptied), "c3")
    assert rows("flat") == [(3,), (9,)] and rows("days") == [(1, 1), (5, 1)]


def test_crawl_stopped_before_its_commit_repeats_no_rows(spark, scratch, monkeypatch):
    crawler = lake.LakeCrawler(spark, f"{scratch}/crawl", "stopped-db")
    files = [("flat/a.csv", 1, "v\n1\n")]
    crawler.crawl(made_up_files(spark, files), "c1")
    files = made_up_files(spark, files + [("flat/b.csv", 2, "v\n2\n")])
    with monkeypatch.context() as patch:
        patch.setattr(crawler.registry, "replace", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            crawler.crawl(files, "c2")
    crawler.crawl(files, "c3")
    assert sorted(r.v for r in spark.table("stopped_db.flat").collect()) == [1, 2]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_holdings_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    exp = {}

    def add(customer, place, amount=1):
        exp.setdefault(customer, [0, 0, 0.0, 0])[place] += amount

    for row in _customer_checks(tables)[0]:
        add(row[2], 0)
    for path, c, recs in parsed(tables):
        for _, fields in recs[1:]:
            get = lambda n: ref.value(recs[0][1], fields, n)
            customer = get("customer_id")
            if len(fields) != len(recs[0][1]) or customer is None or not ref.fits(customer, "bigint"):
                continue
            if c["table"] == "customer_address":
                add(int(customer), 3)
            if c["table"] == "account" and all(get(n) is None or ref.fits(get(n), t) for n, t in (
                    ("account_id", "bigint"), ("opened_on", "date"), ("balance", "double"))):
                add(int(customer), 1)
                add(int(customer), 2, float(get("balance") or 0) if get("status") == "open" else 0.0)
    got = {r.customer_id: list(r)[1:] for r in lake.customer_holdings(spark, tables).collect()}
    assert set(got) == set(exp)
    for customer, values in exp.items():
        assert got[customer] == pytest.approx(values)


def test_similar_table_names_stay_apart(spark, scratch):
    crawler = lake.LakeCrawler(spark, f"{scratch}/crawl", "similar-db")
    files = [("a_b/x.csv", 1, "v\n1\n"), ("Cust/x.csv", 1, "v\n2\n"), ("cust/x.csv", 1, "v\n3\n")]
    crawler.crawl(made_up_files(spark, files), "c1")
    names = dict(crawler.catalog_names())
    files += [("a-b/x.csv", 2, "v\n4\n"), ("cust/y.csv", 2, "v\n5\n")]
    crawler.crawl(made_up_files(spark, files), "c2")
    again = lake.LakeCrawler(spark, f"{scratch}/crawl", "similar-db")
    assert names.items() <= again.catalog_names().items() and len({n.lower() for n in again.catalog_names().values()}) == 4
    held = {t: sorted(r.v for r in spark.table(again.full_name(t)).collect()) for t in ("a_b", "a-b", "Cust", "cust")}
    assert held == {"a_b": [1], "a-b": [4], "Cust": [2], "cust": [3, 5]}
    assert names["a_b"] == "a_b"


def test_complete_listing_removes_what_is_gone(spark, scratch):
    crawler = lake.LakeCrawler(spark, f"{scratch}/crawl", "gone-db")
    files = {"days/d=1/a.csv": "v\n1\n", "days/d=1/b.csv": "v\n2\n", "days/d=2/a.csv": "v\n3\n", "flat/a.csv": "v\n4\n", "flat/b.csv": "v,w\n5,6\n", "old/a.csv": "v\n7\n"}
    listed = lambda day=1: made_up_files(spark, [(p, day, t) for p, t in files.items()])
    rows = lambda table: sorted(tuple(r) for r in spark.table(f"gone_db.{table}").collect())
    crawler.crawl(listed(), "c1", complete=True)
    untouched = set(spark.table("gone_db.days").where("d = 2").inputFiles())
    del files["days/d=1/a.csv"], files["flat/b.csv"], files["old/a.csv"]
    crawler.crawl(listed(), "c2", complete=True)
    assert rows("days") == [(2, 1), (3, 2)] and rows("flat") == [(4,)]
    assert set(spark.table("gone_db.days").where("d = 2").inputFiles()) == untouched
    assert not spark.catalog.tableExists("gone_db.old")
    del files["days/d=2/a.csv"]
    crawler.crawl(listed(), "c3")  # not complete: what is missing stays
    assert rows("days") == [(2, 1), (3, 2)]
    crawler.crawl(listed(), "c4", complete=True)
    assert rows("days") == [(2, 1)] and [r.partition for r in crawler.partitions().collect()] == ["d=1"]
    files["old/a.csv"] = "v\n8\n"
    crawler.crawl(listed(2), "c5", complete=True)
    assert rows("old") == [(8,)]


def test_new_columns_rewrite_no_older_file(spark, scratch):
    crawler = lake.LakeCrawler(spark, f"{scratch}/crawl", "columns-db")
    files = [("flat/b.csv", 1, "v\n1\n"), ("days/d=1/a.csv", 1, "v\n1\n")]
    rows = lambda table: sorted((tuple(sorted(r.asDict().items())) for r in spark.table(f"columns_db.{table}").collect()), key=repr)
    written = lambda table: set(spark.table(f"columns_db.{table}").inputFiles())
    crawler.crawl(made_up_files(spark, files), "c1")
    before = written("flat"), written("days")
    files += [("flat/a.csv", 2, "w,v\nx,2\n"), ("days/d=2/a.csv", 2, "v,w\n2,2026-01-01\n")]
    crawler.crawl(made_up_files(spark, files), "c2")
    assert rows("flat") == [(("v", 1), ("w", None)), (("v", 2), ("w", "x"))]
    assert rows("days") == [(("d", 1), ("v", 1), ("w", None)), (("d", 2), ("v", 2), ("w", dt.date(2026, 1, 1)))]
    assert before[0] < written("flat") and before[1] < written("days")
    # text in a column of numbers: older values are read again as they were written
    files += [("flat/c.csv", 3, "v\n007\n"), ("flat/d.csv", 3, "v\nseven\n")]
    crawler.crawl(made_up_files(spark, files), "c3")
    assert [dict(r)["v"] for r in rows("flat")] == ["007", "1", "2", "seven"]
    assert not before[0] & written("flat")
