"""DataFrame-to-DataFrame operators: reconciliation, summaries, checks and models."""
