"""Hot key detection and salted equi-joins for skewed data."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    equal_null,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from docketry.functions.literals import array_literal
from docketry.session import get_shuffle_partitions
from docketry.sources.locations import count_input_files, get_file_size

# Inputs within both the file and byte limits are too small to overload a task, so skew detection is skipped.
UNPROBED_FILES = 16
SKEW_PROBE_THRESHOLD_BYTES = 8 << 20
PROBE_FRACTION = 0.02
# Keys with fewer sampled rows than this are treated as noise.
MIN_PROBE_HITS = 20
# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Each split of a hot key is a quarter of an average partition, since several splits may hash to the same one.
SPLITS_PER_PARTITION = 4
MAX_SPLITS = 32_768

_SPREAD_COLUMN = "_spread"


def fingerprint(keys: Sequence[str]) -> Column:
    """Hash the key columns into a single 64-bit value. Null keys also get a hash."""
    return xxhash64(*keys)


def _is_small(rows: DataFrame) -> bool:
    has_few_files = 0 < count_input_files(rows) <= UNPROBED_FILES
    return (
        has_few_files
        and sum(get_file_size(rows.sparkSession, file) for file in rows.inputFiles())
        <= SKEW_PROBE_THRESHOLD_BYTES
    )


@dataclass(frozen=True)
class HotKeys:
    """The fingerprints of keys that would overload a task, and the number of splits for each."""

    keys: Sequence[str]
    pieces: dict[int, int]
    rows_per_piece: float

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys | None":
        """Detect hot keys from a sample of the rows. Return None if there are none."""
        if _is_small(rows):
            return None
        sample_df = rows.sample(PROBE_FRACTION, seed=0).select(
            fingerprint(keys).alias("key")
        )
        # Without the filter, every partition would return its top keys, however rare they are.
        frequent_keys = (
            sample_df.rollup("key").count().filter(col("count") >= MIN_PROBE_HITS)
        )
        counts = dict(frequent_keys.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
        split_size = counts.pop(None, 0) / min(
            MAX_SPLITS, SPLITS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        )
        threshold = max(2 * split_size, MIN_PROBE_HITS)
        split_counts = {
            key: math.ceil(count / split_size)
            for key, count in counts.items()
            if count >= threshold
        }
        return (
            cls(keys, split_counts, split_size / PROBE_FRACTION)
            if split_counts
            else None
        )

    @property
    def is_hot(self) -> Column:
        """True for rows with a hot key. Written as SQL because ``isin`` calls the JVM once per value."""
        columns = ", ".join(f"`{key}`" for key in self.keys)
        return expr(
            f"xxhash64({columns}) IN ({', '.join(f'{key_hash}L' for key_hash in self.pieces)})"
        )

    @property
    def piece_count(self) -> Column:
        """The number of splits for the row's key, or 1 if the key is not hot."""
        key_hashes, counts = (
            array_literal(list(values), LongType())
            for values in (self.pieces, self.pieces.values())
        )
        return when(
            self.is_hot, map_from_arrays(key_hashes, counts)[fingerprint(self.keys)]
        ).otherwise(1)


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-tolerant ``left.join(right, on, how)``. With ``null_safe``, null keys match each other.

    Adaptive query execution splits a skewed partition only if both inputs come directly from a shuffle, which
    is not the case when one side was just aggregated by the join key. Adding a derived column to the join key
    forces a shuffle on both sides.

    ``probe`` enables salting, which works regardless of the session config. Pass ``left``, or a DataFrame with
    the same keys that is cheaper to read. For each hot key in it, left rows are distributed across several
    tasks, and only the right rows with that key are replicated. The probe never affects the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would keep the repeats of the right side")
    for key in on:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(
                f"{key} must have one type on both sides, or equal values would hash apart"
            )

    left_hash = right_hash = fingerprint(on)
    if probe is not None and (hot_keys := HotKeys.find(probe, on)):
        num_splits = hot_keys.piece_count
        # The salt must be deterministic for task retries. The partition ID helps spread identical rows.
        left_hash = left_hash.bitwiseXOR(
            pmod(xxhash64(*left.columns, spark_partition_id()), num_splits)
        )
        right = right.withColumn(
            _SPREAD_COLUMN, explode(sequence(lit(0), num_splits - 1))
        )
        right_hash = right_hash.bitwiseXOR(col(_SPREAD_COLUMN))

    right_aliases = {key: f"_right_{key}" for key in (_SPREAD_COLUMN, *on)}
    left = left.withColumn(_SPREAD_COLUMN, left_hash)
    right = right.withColumn(_SPREAD_COLUMN, right_hash).withColumnsRenamed(
        right_aliases
    )
    conditions = (
        equal_null(key, alias) if null_safe else col(key) == col(alias)
        for key, alias in right_aliases.items()
    )
    return left.join(right, reduce(operator.and_, conditions), how).drop(
        _SPREAD_COLUMN, *right_aliases.values()
    )
