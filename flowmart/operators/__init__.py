"""Reusable DataFrame operators: filters, joins, aggregates, windows, top-k and set operations."""
