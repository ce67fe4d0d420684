"""Jobs over the lake's tables, one module per domain.

Each public job has the form ``job(spark, tables_dir) -> DataFrame``: it reads
the Parquet tables it needs from ``tables_dir`` and returns a lazy result.  The
work itself lives in DataFrame-in, DataFrame-out functions beside it, so other
sources can feed the same logic.
"""
