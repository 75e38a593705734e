"""Structured Streaming jobs over the outage log."""
