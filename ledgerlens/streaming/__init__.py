"""Continuously maintained reports (Structured Streaming) and batch-by-batch merges."""
