"""Structured Streaming jobs over arriving sale lines."""
