"""Row-level validation that splits a DataFrame into accepted and rejected rows."""

import operator
from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, length, lit, when
from pyspark.sql.types import StringType, StructType, VarcharType


class ValidationResult(NamedTuple):
    """Each input row is either accepted or rejected. Rejected rows list their violations in ``broken_rules``."""

    accepted: DataFrame
    rejected: DataFrame


def check_rules(df: DataFrame, violations: Mapping[str, Column]) -> ValidationResult:
    """Reject rows that match any violation condition, treating null results as false."""
    conditions = {
        name: coalesce(condition, lit(False)) for name, condition in violations.items()
    }
    is_invalid = reduce(operator.or_, conditions.values(), lit(False))
    rule_names = array(
        *(when(condition, name) for name, condition in conditions.items())
    ).cast("array<string>")
    return ValidationResult(
        df.filter(~is_invalid),
        df.filter(is_invalid).withColumn("broken_rules", array_compact(rule_names)),
    )


def conform_to_schema(
    df: DataFrame, schema: str, length_check_expr: Callable[[str], Column] = col
) -> ValidationResult:
    """Rename and cast columns by position to match ``schema``.

    Spark's cast to ``varchar(n)`` does not enforce the length, so rows that exceed it are rejected as ``long_<column>``.
    Values are never truncated. ``length_check_expr`` maps a column name to the expression whose length is checked.
    """
    target_schema = StructType.fromDDL(schema)
    max_lengths = {
        field.name: field.dataType.length
        for field in target_schema
        if isinstance(field.dataType, VarcharType)
    }
    cast_cols = (
        col(field.name).cast(
            StringType() if field.name in max_lengths else field.dataType
        )
        for field in target_schema
    )
    violations = {
        f"long_{name}": length(length_check_expr(name)) > limit
        for name, limit in max_lengths.items()
    }
    return check_rules(df.toDF(*target_schema.names).select(*cast_cols), violations)
