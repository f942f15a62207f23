"""Structured Streaming versions of two incremental jobs."""
