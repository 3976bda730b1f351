"""Runnable jobs: ingest, backfill, line merge, whole-report runs, and every job by name."""
