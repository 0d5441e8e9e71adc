"""Structured Streaming versions of the incremental per-participant reductions."""
