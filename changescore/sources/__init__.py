"""Batch and streaming readers for tables, text files and broker topics."""
