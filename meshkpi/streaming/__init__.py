"""Structured Streaming jobs over raw response files as they land."""
