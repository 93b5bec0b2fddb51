"""Structured Streaming jobs: timer sessions kept current from the command stream."""
