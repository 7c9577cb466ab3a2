"""Structured Streaming operators that take a streaming DataFrame of points."""
