"""Wall-clock timestamp literals.

The lake's timestamps are ``timestamp_ntz``.  A Python ``datetime`` passed to
``F.lit`` becomes a session-time-zone timestamp, and comparing it with an
NTZ column converts the column, which shifts boundaries when the session is
not UTC and keeps the filter from reaching the Parquet scan.  ``ntz`` builds
the literal from its ISO text instead, with no time zone involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date) -> Column:
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value.isoformat()).cast("timestamp_ntz")
