"""Lazy DataFrame -> DataFrame operators: ingest, reports, audits, sessions, estimates, models."""
