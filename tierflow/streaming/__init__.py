"""Structured Streaming jobs over the landing table."""
