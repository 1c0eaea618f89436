"""Whole jobs: the iterative ranking, dump-to-report runs and report queries."""
