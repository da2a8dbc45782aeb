"""Structured Streaming queries: the chained layers and the live dashboard feeds."""
