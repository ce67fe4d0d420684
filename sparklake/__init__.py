"""sparklake: a PySpark toolkit for a data lake shared by two object stores.

It ingests warehouse tables into CSV, discovers and types the tables in a
folder of CSV files, runs saved SQL over them, plans and performs bulk copies
between object stores from JSON manifests, audits store listings and copy
logs, and generates reproducible synthetic tables.  Every job is an ordinary
DataFrame or Structured Streaming plan.
"""

__version__ = "0.1.0"
