"""Structured Streaming jobs over the manifest stream."""
