"""Structured Streaming jobs: incremental ingest, late-data aggregates and
stateful de-duplication with checkpointed state."""
