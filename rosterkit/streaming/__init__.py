"""Structured Streaming jobs that keep cleaned tables current."""
