"""Structured Streaming jobs: raw-log ingest, impression upserts, scoring, running counts, hourly click rate."""
