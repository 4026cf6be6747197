"""Structured Streaming jobs: bronze ingest, current-version and outcome upserts, live counts, intake windows, scoring."""
