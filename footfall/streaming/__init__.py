"""Structured Streaming jobs that consume the tracking topic."""
