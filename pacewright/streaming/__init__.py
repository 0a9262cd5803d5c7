"""Structured Streaming queries that keep state and report tables up to date."""
