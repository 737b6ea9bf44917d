"""Readers for the extracts and writers for results.

A *location* is a path on any Hadoop file system, or ``table:`` followed by a catalog name.
All writers are append-only: they never overwrite or delete the output of an earlier run.
"""
