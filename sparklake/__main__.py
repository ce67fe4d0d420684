"""Run one job from the command line.

    python -m sparklake JOB --tables DIR [--output PATH] [--format parquet|csv] [--show N]

``--tables`` is the folder of ``<name>.parquet`` tables.  Without
``--output`` the first rows are printed.  Spark settings come from the usual
places (``spark-submit`` options, ``spark-defaults.conf``); jobs that keep
state need ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sparklake.plans import (
    checksums, copylog, copymodel, drift, epidemiology, lake, listing, lookalikes, manifests, master, relational, saved,
    synth, syncing, upkeep, warehouse,
)
from sparklake.sources.csvio import write_csv

MODULES = (
    checksums, copylog, copymodel, drift, epidemiology, lake, listing, lookalikes, manifests, master, relational, saved,
    synth, syncing, upkeep, warehouse,
)
# Table loaders share the job signature but only read a table.
LOADERS = {"load", "load_log", "load_manifests", "lake_listing"}


def jobs() -> dict:
    """Every public ``job(spark, tables_dir)`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in LOADERS or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m sparklake", description="Run one sparklake job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="folder of <name>.parquet tables")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sparklake-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.output is None:
        result.show(args.show, truncate=False)
    elif args.format == "csv":
        write_csv(result, args.output, mode="overwrite")
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
