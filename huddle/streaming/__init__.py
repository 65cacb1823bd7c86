"""Structured Streaming jobs: each takes a streaming DataFrame and returns a writer that is ready to start."""
