"""Restartable Structured Streaming jobs that process a feature export in micro-batches (chunks)."""
