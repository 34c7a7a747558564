"""Streaming variants: change feed, cleaning, running counts."""
