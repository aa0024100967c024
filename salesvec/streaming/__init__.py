"""Structured Streaming versions of the vector and performance jobs."""
