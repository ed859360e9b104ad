"""Structured Streaming jobs over the landing table and the log topic."""
