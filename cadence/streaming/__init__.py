"""Incremental loads: Structured Streaming over arriving log files, and day-range backfills."""
