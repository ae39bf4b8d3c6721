"""Ingestion of tab-separated source rows: validation, type casting and quarantine of invalid rows."""
