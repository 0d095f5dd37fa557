"""Structured Streaming jobs that keep typed tables and daily totals current as submissions arrive."""
