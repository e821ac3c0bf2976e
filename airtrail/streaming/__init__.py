"""Structured Streaming jobs: the same operators, applied micro-batch by micro-batch."""
