"""Incremental batch loading with progress tracking."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    lit,
    percentile_approx,
    xxhash64,
)

from docketry.sources.batch_tables import AppendTable
from docketry.sources.scratch import materialize


def _compute_batch_boundaries(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[str]:
    """Return ascending ``arrival_col`` upper bounds, as strings, that split ``df`` into similarly sized batches."""
    quantiles = [i / num_batches for i in range(1, num_batches)] or [1.0]
    max_arrival = F.max(arrival_col)
    split_points = F.filter(
        percentile_approx(arrival_col, quantiles),
        lambda boundary: boundary < max_arrival,
    )
    return (
        df.agg(
            array_append(array_distinct(split_points), max_arrival).cast(
                "array<string>"
            )
        ).first()[0]
        or []
    )


def load_in_batches(
    source_df: DataFrame,
    arrival_col: str,
    delivery_id: Column,
    num_batches: int,
    progress_folder: str,
    merge: Callable[[DataFrame], None],
) -> None:
    """Pass rows that have not been loaded yet to ``merge``, in batches ordered by ``arrival_col``.

    ``delivery_id`` buckets ``arrival_col`` into short ranges. The progress table stores the row count and id
    checksum of each merged delivery, so new rows are detected in any range. A changed delivery is reprocessed
    in full, so ``merge`` must ignore rows that it has already processed.
    """
    progress = AppendTable(
        source_df.sparkSession,
        progress_folder,
        "delivery bigint, size bigint, checksum decimal(38)",
    )
    bucketed = source_df.withColumn("delivery", delivery_id.cast("bigint"))
    delivery_stats = bucketed.groupBy("delivery").agg(
        count("*").alias("size"),
        F.sum(xxhash64("id").cast("decimal(28)")).alias("checksum"),
        F.min(arrival_col).alias("first"),
        F.max(arrival_col).alias("last"),
    )
    changed = materialize(
        delivery_stats.join(progress.read(), progress.columns, "left_anti")
    )
    min_arrival = changed.agg(F.min("first").cast("string")).first()[0]
    if min_arrival is None:
        return
    arrival_type = source_df.schema[arrival_col].dataType
    recent = bucketed.filter(col(arrival_col) >= lit(min_arrival).cast(arrival_type))
    pending = recent.join(changed, "delivery", "left_semi").drop("delivery")
    for boundary in _compute_batch_boundaries(pending, arrival_col, num_batches):
        cutoff = lit(boundary).cast(arrival_type)
        merge(pending.filter(col(arrival_col) <= cutoff))
        progress.commit(progress.next_batch(), changed.filter(col("last") <= cutoff))
        pending = pending.filter(col(arrival_col) > cutoff)
        changed = changed.filter(col("last") > cutoff)
