"""Helpers for literals that are too large to build element by element."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType, DataType

# Spark's default JSON format would truncate timestamps to milliseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def array_literal(values: list, element_type: DataType) -> Column:
    """Build an array literal from JSON-serializable values, avoiding the per-element JVM calls of ``lit``."""
    return from_json(lit(json.dumps(values)), ArrayType(element_type), JSON_OPTIONS)
