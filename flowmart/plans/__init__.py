"""Marts: staging tables and metric tables composed from the operators."""
