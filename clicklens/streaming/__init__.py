"""Structured Streaming jobs: click topic to counters, clean tables and state."""
