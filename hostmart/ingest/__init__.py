"""Ingestion of listing deliveries, landing folders and lookup tables into the raw layer."""
