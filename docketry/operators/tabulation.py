"""Rollup subtotals and pivot tables over report output."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    grouping_id,
    lit,
)


def subtotals(
    df: DataFrame, levels: Sequence[str], value_col: str, total_col: str
) -> DataFrame:
    """Sum ``value_col`` for every prefix of ``levels``, including the grand total.

    ``depth`` is the number of levels a row is grouped by, which distinguishes a subtotal from a null in the data.
    """
    # Pre-aggregate so that the rollup does not expand every input row once per level.
    leaf_totals = df.groupBy(*levels).agg(F.sum(value_col).alias(total_col))
    depth = len(levels) - bit_count(grouping_id())
    rolled_up = leaf_totals.rollup(*levels).agg(
        depth.alias("depth"), F.sum(total_col).alias(total_col)
    )
    return rolled_up.select("depth", *levels, total_col)


def crosstab(
    df: DataFrame,
    group_col: str,
    pivot_col: str,
    columns: Mapping[str, str],
    value_col: str,
    total_col: str,
) -> DataFrame:
    """Group by ``group_col``, pivot on ``pivot_col`` and sum ``value_col``, adding a total to each row.

    ``columns`` maps each pivot value to its output column name. Empty cells are filled with 0.
    """
    pivoted = df.groupBy(group_col).pivot(pivot_col, list(columns)).sum(value_col)
    # Pivot values may contain dots and backticks, so rename their columns by position.
    pivoted = pivoted.toDF(
        group_col, *(f"_cell{index}" for index in range(len(columns)))
    )
    cells = [coalesce(name, lit(0)) for name in pivoted.columns[1:]]
    row_total = aggregate(
        array(*cells).cast("array<bigint>"),
        lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )
    return pivoted.select(group_col, *cells, row_total).toDF(
        group_col, *columns.values(), total_col
    )


def with_total_row(df: DataFrame, group_col: str) -> DataFrame:
    """Append a grand total row, flagged ``is_total``, to a crosstab, even if the crosstab is empty."""
    sums = (
        coalesce(F.sum(quote_identifier(name)), lit(0)).alias(name)
        for name in df.columns
        if name != group_col
    )
    total_row = df.agg(*sums).withColumn("is_total", lit(True))
    return df.select(lit(False).alias("is_total"), "*").unionByName(
        total_row, allowMissingColumns=True
    )


def infer_pivot_columns(
    df: DataFrame, pivot_col: str, reserved: Iterable[str]
) -> dict[str, str]:
    """Map each non-null value of ``pivot_col`` to a unique column name for ``crosstab``.

    Spark column names are case-insensitive, so collisions with other values or reserved names get a numeric suffix.
    """
    values = sorted(
        row[0] for row in df.select(pivot_col).dropna().distinct().collect()
    )
    used_names = {name.casefold() for name in reserved}
    columns = {}
    for value in values:
        candidates = (
            value if suffix == 1 else f"{value} ({suffix})" for suffix in count(1)
        )
        columns[value] = next(
            name for name in candidates if name.casefold() not in used_names
        )
        used_names.add(columns[value].casefold())
    return columns


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark treats any special characters literally."""
    return "`" + name.replace("`", "``") + "`"
