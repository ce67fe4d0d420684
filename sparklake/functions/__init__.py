"""Column-level building blocks: CSV record splitting, URI handling, date
templates, checksums and JSON schema checks."""
