"""Approximate aggregations (sketches) and fitted statistical models."""
