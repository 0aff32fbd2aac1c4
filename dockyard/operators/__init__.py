"""Reusable DataFrame operators: deduplication, merges, type-2 history,
aspect sentiment and data-quality checks."""
