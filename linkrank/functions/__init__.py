"""Reusable column expressions: tokenising, N-Triples shapes and text output."""
