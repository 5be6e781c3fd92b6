"""Structured Streaming jobs over the passenger and CSV feeds."""
