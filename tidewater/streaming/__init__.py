"""Structured Streaming jobs: sources, sinks and the stream analyses."""
