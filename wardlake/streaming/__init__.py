"""Structured Streaming jobs that resume from lake checkpoints with exactly-once semantics."""
