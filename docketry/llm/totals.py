"""Running totals over a sorted DataFrame: per-partition prefix sums, offset by the totals of earlier partitions."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get
from pyspark.sql.types import LongType

from docketry.functions.literals import array_literal
from docketry.llm.batches import Batches, lengths_to_offsets, map_batches
from docketry.sources.scratch import materialize

SHARD_COLUMNS = "shard int, shard_offset bigint"
SHARD_TOTALS_SCHEMA = "shard int, total bigint"


def add_shard_offsets(batches: Iterable[pa.RecordBatch], value_col: str) -> Batches:
    """Add ``SHARD_COLUMNS``: the partition id and the sum of ``value_col`` over preceding rows in the partition."""
    shard = TaskContext.get().partitionId()
    running_sum = 0
    for batch in batches:
        offsets = running_sum + lengths_to_offsets(batch[value_col].to_numpy())
        running_sum = offsets[-1]
        batch = batch.append_column(
            "shard", pa.array(np.full(batch.num_rows, shard, np.int32))
        )
        yield batch.append_column("shard_offset", pa.array(offsets[:-1]))


def shard_totals(sharded: DataFrame, value_col: str) -> DataFrame:
    """Sum ``value_col`` for each non-empty shard. The result has ``SHARD_TOTALS_SCHEMA``."""
    return sharded.groupBy("shard").agg(F.sum(value_col).alias("total"))


def with_global_offset(
    sharded: DataFrame, totals: DataFrame, output_col: str
) -> DataFrame:
    """Replace the stored ``SHARD_COLUMNS`` with ``output_col``, the sum over all preceding rows, using ``totals``."""
    totals_by_shard = dict(totals.collect())
    shard_starts = lengths_to_offsets(
        [
            totals_by_shard.get(shard, 0)
            for shard in range(max(totals_by_shard, default=0))
        ]
    ).tolist()
    global_offset = get(array_literal(shard_starts, LongType()), "shard") + col(
        "shard_offset"
    )
    return sharded.withColumn(output_col, global_offset).drop("shard", "shard_offset")


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of the non-null integer ``value_col`` in ``order_by`` order."""
    schema = f"{df.schema.toDDL()}, {SHARD_COLUMNS}"
    sharded = materialize(
        map_batches(
            df.orderBy(*order_by),
            lambda batches: add_shard_offsets(batches, value_col),
            schema,
        )
    )
    return with_global_offset(sharded, shard_totals(sharded, value_col), output_col)
