"""Warehouse load jobs. Each is idempotent, so rerunning it adds no duplicates."""
