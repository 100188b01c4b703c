"""Structured Streaming jobs over landed page files and topic snapshot files."""
