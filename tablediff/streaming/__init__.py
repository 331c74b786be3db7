"""Incremental and streaming reconciliation."""
