"""Recurring analyst queries over the gold layer."""
