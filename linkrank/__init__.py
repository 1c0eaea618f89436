"""Rank the pages of a knowledge base's page-links dump with Spark, and check
and maintain the dump: link extraction, the damped ranking rounds, reports,
delivery checks, labels, sketches and streaming link edits."""
