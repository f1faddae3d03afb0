"""Structured Streaming versions of the counts and loads."""
