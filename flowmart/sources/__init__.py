"""Scans and sinks: typed reads of landed tables and idempotent writes."""
