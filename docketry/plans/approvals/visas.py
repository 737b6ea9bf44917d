"""Shared helpers for jobs that process visas (approval signatures)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from docketry.functions.periods import truncate_to_month

PROJECT = "mostparentdocunid"
SIGNER = "author_ln_edit"


def is_first_level() -> Column:
    """Return a predicate that matches signatures at the first signing level."""
    return col("currentlevel") == 1


def filter_first_level(visas: DataFrame) -> DataFrame:
    """Filter to first-level signatures, which are the ones that count as a specialist's work."""
    return visas.filter(is_first_level())


def with_report_month(visas: DataFrame) -> DataFrame:
    """Drop visas with a null signer or creation time, and add ``report_month``."""
    return visas.filter(isnotnull("created") & isnotnull(SIGNER)).withColumn(
        "report_month", truncate_to_month("created")
    )
