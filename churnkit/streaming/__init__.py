"""Structured Streaming jobs over a landing folder of request files."""
