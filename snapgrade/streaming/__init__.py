"""Structured Streaming jobs that keep gradebook tables current as lines arrive."""
