"""Structured Streaming jobs over the landing check-in log."""
