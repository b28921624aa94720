"""Structured Streaming jobs over tables that arrive as files."""
