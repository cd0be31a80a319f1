"""Batch jobs: ingestion syncs, bonus runs and the named query entry points."""
