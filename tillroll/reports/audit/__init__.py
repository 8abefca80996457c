"""Data quality reports: duplicates, missing data, referential integrity and reconciliation."""

__all__ = []
