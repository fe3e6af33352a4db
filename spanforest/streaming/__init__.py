"""Structured Streaming jobs over landing text and arc streams."""
