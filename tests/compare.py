"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (np.floating,)):
        return canon(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return canon(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return canon(v.asDict(), digits)
    return v


def spark_rows(df):
    return [tuple(canon(x) for x in row) for row in df.collect()]


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(canon(x) for x in row) for row in res.fetchall()]


def assert_same(df, con, sql, check_columns=True):
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    key = lambda r: repr(r)
    assert len(got) == len(expected), (len(got), len(expected))
    got_s, exp_s = sorted(got, key=key), sorted(expected, key=key)
    for g, e in zip(got_s, exp_s):
        assert g == e, (g, e)
