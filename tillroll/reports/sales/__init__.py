"""Sales reports by product, country and time period."""

__all__ = []
