"""Placeholder rows that let consumers distinguish an empty report from one that did not run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit


def values_to_dataframe(
    spark: SparkSession, col_name: str, values: Sequence
) -> DataFrame:
    """Create a single-column DataFrame from parameter values, such as the months of a run."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(col_name)
    )


def _append_placeholders(
    report: DataFrame, missing_df: DataFrame, values: Mapping[str, object]
) -> DataFrame:
    literal_cols = {
        name: lit(value).cast(report.schema[name].dataType)
        for name, value in values.items()
    }
    return report.unionByName(
        missing_df.withColumns(literal_cols), allowMissingColumns=True
    )


def with_placeholder_if_empty(
    report: DataFrame, values: Mapping[str, object], witness: DataFrame | None = None
) -> DataFrame:
    """Return the report or, if it is empty, a single row with ``values`` and nulls in the remaining columns.

    ``witness`` is a cheaper DataFrame to check instead. It must be empty if and only if the report is.
    """
    witness = report if witness is None else witness
    missing_df = (
        report.sparkSession.range(1, numPartitions=1).select().filter(~witness.exists())
    )
    return _append_placeholders(report, missing_df, values)


def with_group_placeholders(
    report: DataFrame,
    groups: DataFrame,
    values: Mapping[str, object],
    witness: DataFrame | None = None,
) -> DataFrame:
    """Append a placeholder row for each row of ``groups`` that has no match in the report.

    ``witness`` is a cheaper DataFrame to check instead. It must contain exactly the same groups as the report.
    """
    existing_groups = (
        (report if witness is None else witness).select(*groups.columns).distinct()
    )
    return _append_placeholders(
        report, groups.join(existing_groups, groups.columns, "left_anti"), values
    )
