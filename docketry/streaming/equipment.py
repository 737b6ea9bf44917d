"""Streaming equipment inventory counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from docketry.plans.equipment.current import (
    ITEM_KEY,
    item_versions,
    superseding_versions,
)
from docketry.session import run_concurrently
from docketry.sources.batch_tables import CounterTable, UpsertTable
from docketry.sources.catalog import Sources
from docketry.streaming.live_table import MicroBatch, LiveTable

_GROUP_KEYS = ["location_unit", "category"]


class InventoryCounts(LiveTable):
    """Counts of non-deleted items by site and category.

    A streaming aggregation cannot retract rows, so the latest version of each item is stored. A version that
    replaces it decrements the old group's count and increments the new group's.
    """

    streams = ("equipment",)

    def __init__(
        self, spark: SparkSession, sources: Sources, folder: str | None = None
    ):
        super().__init__(spark, sources, folder)
        group_fields = "location_unit string, category string"
        items_schema = f"{ITEM_KEY} string, id bigint, modified timestamp_ntz, {group_fields}, deleted boolean"
        self.items = UpsertTable(
            spark, f"{self.folder}/items", items_schema, [ITEM_KEY]
        )
        self.counts = CounterTable(
            spark, f"{self.folder}/counts", f"{group_fields}, units bigint", _GROUP_KEYS
        )

    def changes(self, equipment: DataFrame) -> DataFrame:
        return item_versions(equipment).select(*self.items.columns)

    def apply(self, batch: MicroBatch) -> None:
        versions = batch.keep(
            superseding_versions(batch.rows, self.items, batch.number)
        )
        added = versions.filter(~col("deleted")).select(
            *_GROUP_KEYS, lit(1).alias("units")
        )
        retracted = (
            versions.select("replaces.*")
            .filter(~col("deleted"))
            .select(*_GROUP_KEYS, lit(-1).alias("units"))
        )
        count_deltas = (
            added.unionByName(retracted)
            .groupBy(*_GROUP_KEYS)
            .agg(F.sum("units").alias("units"))
        )
        run_concurrently(
            self.spark,
            lambda: self.items.commit(batch.number, versions),
            lambda: self.counts.commit(batch.number, count_deltas),
        )

    def read(self) -> DataFrame:
        return self.counts.read()


def stream_inventory_counts(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Update item counts by site and category, retracting moved and deleted items from their previous counts."""
    return InventoryCounts(spark, sources, output).catch_up(batches)
