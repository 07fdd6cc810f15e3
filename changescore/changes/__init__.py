"""Capture, parse, replay and audit CDC events."""
