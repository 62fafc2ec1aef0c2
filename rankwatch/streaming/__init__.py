"""Structured Streaming jobs over landed pages and lookups."""
