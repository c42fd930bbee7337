"""Staging of raw JSON log lines for the warehouse and the hourly refresh, and the malformed-line report."""

__all__ = [
]
