"""Predicates for unit, position and role rows in the organisation structure, and role list matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from docketry.functions.text import is_not_blank
from docketry.operators.containment import contains_join

UNIT, POSITION, ROLE = "1", "2", "3"

ACCOUNT_COL = "acl_staffln"


def is_kind(*kinds: str) -> Column:
    """Return true for rows of any of the given kinds, whether active or not."""
    return col("typeunit").isin(*kinds)


def is_active(*kinds: str) -> Column:
    """Return true for active rows of any of the given kinds."""
    return is_kind(*kinds) & (col("active") == "1")


def is_occupied_position() -> Column:
    """Return true for active positions held by an employee."""
    return is_active(POSITION) & is_not_blank("personfio") & is_not_blank("stfuid")


def get_active_roles(structure: DataFrame) -> DataFrame:
    """Return the active roles. Roles without an ID cannot be referenced and are excluded."""
    return structure.filter(is_active(ROLE) & is_not_blank("unid"))


def match_listed_roles(assignees: DataFrame, roles: DataFrame) -> DataFrame:
    """Pair each ``role_unid`` found in ``matrixunid`` with the other ``assignees`` columns, returning distinct rows.

    The IDs vary in length and are concatenated with arbitrary delimiters or none, so the list cannot be split
    and IDs are matched as substrings.
    """
    role_ids = roles.select(col("unid").alias("role_unid"))
    return contains_join(assignees, "matrixunid", role_ids, "role_unid").drop(
        "first_position"
    )
