"""Structured Streaming upkeep of the mart and daily totals."""
