"""Parquet tables written in numbered batches, used as sinks for incremental loads and streams.

Each batch is a ``batch=<n>`` folder published by an atomic rename. Committing the same batch id again is a
no-op, so a batch replayed after a failure takes effect exactly once. A batch holds only changes, so
its write cost is independent of table size. Keyed tables sort their files by the lookup column and add a Bloom
filter on it, so looking up a small batch's keys skips most of the data.

To keep reads cheap, a keyed table compacts its newest folders into one ``merged=<first>_<last>``, or into a
``snapshot=<last>`` if the compaction covers all batches. Compaction is size-tiered: an older folder is included
only once the newer ones reach a comparable size, so small batches don't trigger a rewrite of a large table.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from docketry.operators.skew import spread_join
from docketry.sources.catalog import read_folders
from docketry.sources.keyed_files import bloom_filter_options, prune_by_keys
from docketry.sources.locations import exists, get_folder_size, list_folder
from docketry.sources.sinks import publish_folder

# Maximum number of folders that a read of a keyed table has to merge.
MAX_FOLDERS = 16
# Compaction includes the next older folder unless its size exceeds this multiple of all newer folders combined.
COMPACTION_RATIO = 2


class _BatchRange(NamedTuple):
    """A folder that holds batches ``first`` through ``last``. Batch ids may be negative."""

    first: float
    last: int
    folder: str


class AppendTable:
    """An append-only table, read as the union of all its batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.names

    def _stretches(self, before: float = math.inf) -> list[_BatchRange]:
        """Return the fewest batch ranges that cover every batch id below ``before`` exactly once, newest first."""
        candidates, selected = [], []
        for name in list_folder(self.spark, self.folder):
            prefix, _, id_range = name.partition("=")
            if prefix in ("batch", "merged", "snapshot"):
                batch_ids = [int(batch_id) for batch_id in id_range.split("_")]
                first = -math.inf if prefix == "snapshot" else batch_ids[0]
                candidates.append(
                    _BatchRange(first, batch_ids[-1], f"{self.folder}/{name}")
                )
        for batch_range in sorted(candidates, key=lambda r: (-r.last, r.first)):
            if batch_range.last < before:
                selected.append(batch_range)
                before = batch_range.first
        return selected

    def _stored(self, ranges: Sequence[_BatchRange]) -> DataFrame:
        return read_folders(
            self.spark, [batch_range.folder for batch_range in ranges], self.schema
        )

    def _publish(self, rows: DataFrame, folder: str) -> None:
        publish_folder(rows, folder)

    def next_batch(self) -> int:
        """Return the id after the highest committed batch, or 0 if there are no batches."""
        return (
            max((batch_range.last for batch_range in self._stretches()), default=-1) + 1
        )

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Write ``rows`` as the given batch, unless it is already committed."""
        folder = f"{self.folder}/batch={batch_id}"
        if not exists(self.spark, folder):
            self._publish(rows.select(*self.schema.names).to(self.schema), folder)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._stored(self._stretches())


class KeyedTable(AppendTable, ABC):
    """A merge-on-read table that combines its batches into one row per key.

    The keys passed to ``look_up`` must include the lookup column ``sought``, which defaults to the first key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        sought: str | None = None,
    ):
        super().__init__(spark, folder, schema)
        self.keys = list(keys)
        self.sought = sought or keys[0]
        self.values = [name for name in self.schema.names if name not in self.keys]

    @abstractmethod
    def _merge(self, stored_df: DataFrame) -> DataFrame:
        """Reduce stored rows to at most one per key, keeping the stored columns."""

    def _merge_changes(self, stored_df: DataFrame) -> DataFrame:
        """Merge rows for a partial compaction. The result must remain mergeable with older batches."""
        return self._merge(stored_df)

    def _publish(self, rows: DataFrame, folder: str) -> None:
        publish_folder(
            rows.sortWithinPartitions(self.sought),
            folder,
            **bloom_filter_options(self.sought),
        )

    def _fold(self, ranges: Sequence[_BatchRange]) -> None:
        sizes = [
            get_folder_size(self.spark, batch_range.folder) for batch_range in ranges
        ]
        num_to_compact = len(ranges) - MAX_FOLDERS + 1
        while num_to_compact < len(ranges) and sizes[
            num_to_compact
        ] <= COMPACTION_RATIO * sum(sizes[:num_to_compact]):
            num_to_compact += 1
        stored_df = self._stored(ranges[:num_to_compact])
        first = ranges[num_to_compact - 1].first
        last = ranges[0].last
        if num_to_compact == len(ranges):
            self._publish(self._merge(stored_df), f"{self.folder}/snapshot={last}")
        else:
            self._publish(
                self._merge_changes(stored_df), f"{self.folder}/merged={first}_{last}"
            )

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        super().commit(batch_id, rows)
        if len(ranges := self._stretches(before=batch_id + 1)) > MAX_FOLDERS:
            self._fold(ranges)

    def read(self) -> DataFrame:
        """Read the table, merged to one row per key."""
        return self._merge(self._stored(self._stretches())).select(*self.columns)

    def look_up(
        self, keys_df: DataFrame, before: int, recent: Column | None = None
    ) -> DataFrame:
        """Return the rows matching ``keys_df`` as they were prior to batch ``before``, even when it is replayed.

        ``recent`` is a time predicate that lets the scan skip old files. If it holds for a stored row of
        a key, it must hold for all later rows of that key.
        """
        stored_df = self._stored(self._stretches(before))
        stored_df = prune_by_keys(
            stored_df if recent is None else stored_df.filter(recent),
            keys_df,
            self.sought,
        )
        # A full key has at most one stored row per batch, so only a join on a partial key can be skewed.
        join = DataFrame.join if set(keys_df.columns) == set(self.keys) else spread_join
        return self._merge(
            join(stored_df, keys_df.distinct(), keys_df.columns, "left_semi")
        ).select(*self.columns)


class UpsertTable(KeyedTable):
    """A keyed table that keeps each key's row from the latest batch containing that key."""

    REMOVED = "removed"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        sought: str | None = None,
    ):
        super().__init__(
            spark,
            folder,
            f"{schema}, {self.REMOVED} boolean, written_in bigint",
            keys,
            sought,
        )
        self.columns = StructType.fromDDL(schema).names

    def _merge_changes(self, stored_df: DataFrame) -> DataFrame:
        latest_df = stored_df.groupBy(*self.keys).agg(
            max_by(struct(*self.values), "written_in").alias("latest")
        )
        return latest_df.select(*self.keys, "latest.*")

    def _merge(self, stored_df: DataFrame) -> DataFrame:
        return self._merge_changes(stored_df).filter(~col(self.REMOVED))

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert ``rows``, one per key. A row with ``removed`` set to true is a tombstone that deletes its key."""
        is_removed = col(self.REMOVED) if self.REMOVED in rows.columns else lit(False)
        super().commit(
            batch_id,
            rows.withColumns({self.REMOVED: is_removed, "written_in": lit(batch_id)}),
        )


class CounterTable(KeyedTable):
    """A keyed table whose batches hold signed counter deltas. Keys whose counters all sum to zero are dropped."""

    def _merge(self, stored_df: DataFrame) -> DataFrame:
        totals = stored_df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self.values)
        )
        return totals.filter(sum(F.abs(name) for name in self.values) > 0)
