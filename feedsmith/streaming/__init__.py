"""Incremental daily count slices, in batch and as a Structured Streaming query."""
