"""Incremental loading and event sequence analysis of the status change log."""
