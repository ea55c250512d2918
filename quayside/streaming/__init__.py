"""Structured Streaming jobs over berthing files as they land."""
