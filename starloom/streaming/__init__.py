"""Structured Streaming versions of the raw-feed jobs, each micro-batch handled by the batch
operators and written once per batch id."""
