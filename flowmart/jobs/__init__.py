"""Whole refresh jobs: read raw logs, load them idempotently, stage them and
publish the marts into a layered warehouse (raw, staging, marts)."""
