"""Structured Streaming jobs over the point stream."""
