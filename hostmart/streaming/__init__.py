"""Structured Streaming jobs that update tables as deliveries arrive."""
