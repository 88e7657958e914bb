"""Structured Streaming jobs that keep the current table and its totals up to date."""
