"""Structured Streaming jobs that keep indexes, metrics and the warehouse up to date."""
