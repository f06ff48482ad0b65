"""Structured Streaming jobs that keep citation tables and counts current."""
