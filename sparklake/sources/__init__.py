"""Readers and writers: named Parquet tables, CSV folders, warehouse
connections, relational catalogs, lake file listings and object stores."""
