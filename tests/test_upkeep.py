"""Compaction and erasure of CSV files, against plain-Python rules; odd files
are made up for the test."""

import hashlib
from collections import Counter

import pytest

from sparklake.plans import upkeep
from sparklake.sources.tables import read_table
from tests import lake_rules as ref

MADE_UP = {
    "t/a.csv": '﻿id,name,name,\r\n1," x ","a,""b""\nc",z\r\n\r\n2\r\n3,p,q,r,dropped\r\n',
    "t/b.csv": '\n\nname,id\n"07",7\n"",107\n,\n  sp , 207 ',
    "t/c.csv": "",
    "t/_temporary/d.csv": "customer_id,id\n1,07\n C-07 ,1\nC-07\n",
    "one/k=v w/l=é/e.csv": 'only\n""\nx\n""\n' + "y" * 900 + "\n",
    "one/k=v w/l=é/f.csv": "only\n",
    "one/k=2/g.csv": "other\n" + "".join(f"{i}\n" for i in range(500)),
    "t/readme.txt": "id\n07\n",
}


def listing(spark, files=MADE_UP):
    rows = [(i, ref.ROOT + p, len(c.encode()), None, c) for i, (p, c) in enumerate(files.items())]
    return spark.createDataFrame(rows, "file_id long, path string, size long, modified_at timestamp_ntz, content string")


def contents(files):
    """Per table and partition, its records as named values, with their counts."""
    out = {}
    for path, _, _, text, c in ref.data_files(files):
        recs, here = ref.records(text), out.setdefault((c["table"], c["partition"]), Counter())
        header = [h or "" for h in recs[0][1]] if recs else []
        keys = [(h, header[:i].count(h)) for i, h in enumerate(header)]
        for _, fields in recs[1:]:
            here[frozenset((k, v) for k, v in zip(keys, fields) if v is not None)] += 1
    return out


def plain(df):
    return [(r.path, r.size, r.modified_at, r.content) for r in df.select("path", "size", "modified_at", "content").collect()]


def test_erasure_from_the_lake(spark, odd):
    files = read_table(spark, odd, "lake_files").select("path", "content")
    changed = {r.path: r for r in upkeep.without_customers(files.where(files.path.endswith(".csv")), lambda c: c.endswith("07")).collect()}
    for path, text in files.collect():
        recs = ref.records(text) if path.endswith(".csv") else []
        header = [h or "" for h in recs[0][1]] if recs else []
        name = "customer_id" if "customer_id" in header else "id"
        stay = [f for i, (_, f) in enumerate(recs) if i == 0 or not (ref.value(header, f, name) or "").strip(" ").endswith("07")]
        if len(stay) == len(recs):
            assert path not in changed
        else:
            assert changed[path].removed == len(recs) - len(stay)
            assert [f for _, f in ref.records(changed[path].content)] == stay
    assert changed
