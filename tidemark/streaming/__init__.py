"""Structured Streaming jobs: closed 5-minute buckets and the continuously merged clean table."""
