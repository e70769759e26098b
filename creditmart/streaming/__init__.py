"""Structured Streaming jobs that keep the stores current as raw rows arrive."""
