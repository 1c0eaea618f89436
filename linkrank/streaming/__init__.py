"""Structured Streaming jobs that keep links, counts and the ranking current."""
