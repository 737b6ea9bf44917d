"""Batch jobs, organised into one package per subject area.

Each job takes a SparkSession and the ``sources`` to read, and returns a DataFrame. Jobs that write their result take
an ``output`` path and return the written data. If ``output`` is omitted, they write to a scratch directory.
"""
