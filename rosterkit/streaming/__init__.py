"""Structured Streaming variants of the ingest and merge steps."""
