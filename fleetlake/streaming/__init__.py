"""Structured Streaming jobs: raw ingest, windowed aggregates, dedup, joins, running results."""
