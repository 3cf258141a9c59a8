"""Structured Streaming jobs: file-arrival ingestion, event deduplication
and keyed upserts. Every stream restarts from its checkpoint and writes
idempotently per micro-batch."""
