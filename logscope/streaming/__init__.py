"""Structured Streaming jobs: windowed reports, alerts, sessions and incremental ingest."""
