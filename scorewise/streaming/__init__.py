"""Structured Streaming versions of the insights, fed as files land."""
