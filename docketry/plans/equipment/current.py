"""The current state of each equipment item, derived from version timestamps rather than current-version flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    max_by,
    struct,
    when,
)

from docketry.functions.text import first_match, is_blank, is_not_blank
from docketry.operators.versions import latest_per_key
from docketry.session import run_concurrently
from docketry.sources.batch_tables import UpsertTable
from docketry.sources.catalog import Sources, read_source
from docketry.sources.deliveries import load_in_batches
from docketry.sources.schemas import SCHEMAS
from docketry.sources.scratch import new_scratch_folder

ITEM_KEY = "inventory_number"
VERSION_ORDER = ("modified", "id")
# The incremental load checkpoints its progress in id ranges of this size.
IDS_PER_DELIVERY = 10_000


def item_versions(equipment: DataFrame) -> DataFrame:
    """Filter to versions with a non-blank item key and derive the ``deleted`` flag from ``delete_mark``."""
    return equipment.filter(is_not_blank(ITEM_KEY)).withColumn(
        "deleted", is_not_blank("delete_mark")
    )


def superseding_versions(
    versions: DataFrame, target_table: UpsertTable, batch_id: int
) -> DataFrame:
    """Return each item's latest version in the batch, if it is newer than the one stored before that batch.

    The ``replaces`` column holds the stored version as a struct, and is null for a new item.
    """
    latest = latest_per_key(versions, [ITEM_KEY], VERSION_ORDER)
    existing = target_table.look_up(versions.select(ITEM_KEY), before=batch_id)
    joined = latest.join(
        existing.select(
            ITEM_KEY, struct(*existing.drop(ITEM_KEY).columns).alias("replaces")
        ),
        ITEM_KEY,
        "left",
    )
    existing_sort_key = struct(
        *(col("replaces")[name].alias(name) for name in VERSION_ORDER)
    )
    return joined.filter(
        isnull("replaces") | (struct(*VERSION_ORDER) > existing_sort_key)
    )


class CurrentEquipment:
    """Stores each item's latest version in ``folder/items``, and versions with a blank key in ``folder/quarantine``.

    Deleted items are kept as tombstones so that a late-arriving older version cannot restore them.
    """

    SCHEMA = f"""
        {ITEM_KEY} string, id bigint, modified timestamp_ntz, category string, status_unit_name string,
        location_unit string, enterprise_owner_unit string, deleted boolean"""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.items = UpsertTable(spark, f"{folder}/items", self.SCHEMA, [ITEM_KEY])
        self.quarantine = UpsertTable(
            spark, f"{folder}/quarantine", SCHEMAS["equipment"], ["id"]
        )

    def merge(self, versions: DataFrame) -> None:
        """Apply a batch's inserts, updates and deletes. The merge is idempotent and accepts out-of-order batches."""
        batch_id = self.items.next_batch()
        changes = superseding_versions(
            item_versions(versions).select(*self.items.columns), self.items, batch_id
        )
        run_concurrently(
            self.spark,
            lambda: self.items.commit(batch_id, changes),
            lambda: self.quarantine.commit(
                self.quarantine.next_batch(), versions.filter(is_blank(ITEM_KEY))
            ),
        )

    def read(self) -> DataFrame:
        """Return the current items, excluding tombstones."""
        return self.items.read().filter(~col("deleted")).drop("deleted")


def equipment_current_upsert(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert new versions into the current-state table and return its non-deleted items."""
    folder = output or new_scratch_folder(spark)
    table = CurrentEquipment(spark, folder)
    versions = read_source(spark, sources, "equipment")
    delivery_id = expr(f"id div {IDS_PER_DELIVERY}")
    load_in_batches(
        versions, "id", delivery_id, batches, f"{folder}/progress", table.merge
    )
    return table.read()


def equipment_version_flag_audit(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find items that are missing, duplicated or stale in the inventory due to an incorrect ``last_version`` flag."""
    is_flagged = col("last_version") == 1
    item_stats = (
        item_versions(read_source(spark, sources, "equipment"))
        .groupBy(ITEM_KEY)
        .agg(
            count("*").alias("versions"),
            count_if(is_flagged).alias("flagged"),
            F.max(when(is_flagged, col("id"))).alias("flagged_id"),
            max_by("id", struct(*VERSION_ORDER)).alias("newest_id"),
        )
    )
    problem = first_match(
        [
            (col("flagged") == 0, "none_flagged"),
            (col("flagged") > 1, "several_flagged"),
            (col("flagged_id") != col("newest_id"), "outdated_flag"),
        ]
    )
    return item_stats.select(
        ITEM_KEY, problem.alias("problem"), "versions", "flagged", "newest_id"
    ).dropna(subset="problem")
