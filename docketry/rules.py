"""Text comparison and settings deserialization shared by the report rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, is_dataclass
from typing import get_args, get_origin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from docketry.functions.text import fold_case


@dataclass(frozen=True, kw_only=True)
class TextRules:
    """Compare text exactly or, if ``collated``, ignoring case and trailing spaces as the source databases do."""

    collated: bool = False

    def key(self, column: Column | str) -> Column:
        """Return the comparison key for a text column."""
        column = col(column) if isinstance(column, str) else column
        return fold_case(column) if self.collated else column

    def is_any(self, column: str, *values: str) -> Column:
        """Return a condition that is true where ``column`` matches any of the values."""
        return self.key(column).isin(*(self.key(lit(value)) for value in values))

    def keyed(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace ``columns`` with their comparison keys. Use for columns that are compared but never displayed."""
        return (
            df.withColumns({name: self.key(name) for name in columns})
            if self.collated
            else df
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate on all columns by comparison key, keeping the row whose original values sort first."""
        if not self.collated:
            return df.distinct()
        keys = (
            self.key(name) if dtype == "string" else name for name, dtype in df.dtypes
        )
        return (
            df.groupBy(*keys)
            .agg(F.min(struct(*df.columns)).alias("_smallest"))
            .select("_smallest.*")
        )


def from_settings(target_type, value):
    """Recursively convert parsed JSON to ``target_type``. Unknown fields and wrong types raise ``ValueError``."""
    json_type = (
        dict
        if is_dataclass(target_type)
        else {Sequence: list, Mapping: dict}.get(get_origin(target_type), target_type)
    )
    if not isinstance(value, json_type):
        raise ValueError(
            f"{value!r} is not of type {getattr(json_type, '__name__', json_type)}"
        )
    if is_dataclass(target_type):
        field_types = {field.name: field.type for field in fields(target_type)}
        try:
            return target_type(
                **{
                    name: from_settings(field_types.get(name, object), item)
                    for name, item in value.items()
                }
            )
        except TypeError as error:
            raise ValueError(str(error)) from error
    if get_origin(target_type) is Sequence:
        return tuple(from_settings(get_args(target_type)[0], item) for item in value)
    return value
