"""Structured Streaming jobs: scoring and running monitors."""
