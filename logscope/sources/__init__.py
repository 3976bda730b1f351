"""Readers for raw log input and the run folders jobs write to."""
