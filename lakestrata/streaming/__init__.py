"""Structured Streaming versions of the cleaning, merge and counting jobs."""
