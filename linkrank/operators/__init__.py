"""DataFrame-to-DataFrame building blocks of the link-ranking jobs."""
