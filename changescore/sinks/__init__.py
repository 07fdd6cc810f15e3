"""Idempotent sinks: repeated writes do not create duplicate rows."""
