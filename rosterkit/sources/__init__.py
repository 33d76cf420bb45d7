"""Scans and sinks: landing tables, delivered CSV files and written table state."""
