"""Structured Streaming jobs: scoring request uploads as they arrive."""
