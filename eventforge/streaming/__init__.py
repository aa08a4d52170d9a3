"""Structured Streaming jobs: consumers of the topic and publishers of records."""
