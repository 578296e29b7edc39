"""Structured Streaming jobs: running totals, keyed upserts, windowed counts and
exactly-once ingestion of road links and dump lines."""
