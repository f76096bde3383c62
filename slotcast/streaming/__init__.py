"""Structured Streaming jobs over labelled readings that arrive as files."""
