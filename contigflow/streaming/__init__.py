"""Structured Streaming over arriving coverage files."""
