"""Structured Streaming feeds of the live transaction monitor."""
