"""Reusable DataFrame operators: keyed de-duplication, batch merges into
versioned tables, per-group top-k and rollups."""
