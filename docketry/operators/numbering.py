"""Global row numbers and ranks, computed without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import LongType

from docketry.functions.literals import array_literal
from docketry.operators.skew import HotKeys, spread_join
from docketry.sources.scratch import materialize


def _number_sorted_rows(sorted_df: DataFrame, output_col: str) -> DataFrame:
    id_cols = {
        "_partition": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    materialized_df = materialize(sorted_df.withColumns(id_cols))
    partition_stats = sorted(
        materialized_df.groupBy("_partition")
        .agg(F.min("_serial"), count("*"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_row_number = 1
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_id
        next_row_number += row_count
    row_number = col("_serial") + get(array_literal(offsets, LongType()), "_partition")
    return materialized_df.withColumn(output_col, row_number).drop(*id_cols)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers as ``output_col``, ordered by ``order_by``.

    Rows are sorted globally, numbered within each partition, and offset by the row counts of earlier partitions.
    Spark resamples the range boundaries each time the sort runs, so the sorted rows are materialized first. The
    result reads from that table and is cheap to reuse.
    """
    return _number_sorted_rows(df.orderBy(*order_by), output_col)


def number_distinct_rows(
    df: DataFrame, order_by: Sequence[str], key_col: str, output_col: str
) -> DataFrame:
    """Deduplicate and number rows by ``order_by``, then ``key_col``. Rows that share a key must be identical.

    The sort co-locates duplicates, so a separate shuffle is needed only if one key has enough to overload a task.
    """
    sort_cols = [*order_by, key_col]
    if HotKeys.find(df, [key_col]):
        return number_rows(df.distinct(), sort_cols, output_col)
    return _number_sorted_rows(
        df.repartitionByRange(*sort_cols)
        .dropDuplicates(sort_cols)
        .sortWithinPartitions(sort_cols),
        output_col,
    )


def with_rank(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Add the rank as ``output_col``: 1 plus the number of rows with a higher score, so ties share a rank."""
    # Break ties with a row hash so the sort can spread a heavily skewed score across partitions.
    numbered_df = number_rows(df, [desc(score_col), xxhash64(*df.columns)], output_col)
    ranks = numbered_df.groupBy(score_col).agg(F.min(output_col).alias(output_col))
    return spread_join(
        numbered_df.drop(output_col),
        ranks,
        [score_col],
        null_safe=True,
        probe=numbered_df,
    )
