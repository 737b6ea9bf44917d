"""Equipment history derived from stored versions: state intervals, month-end stock and moves between locations."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from docketry.defaults import AS_OF, FIRST_EQUIPMENT_DAY
from docketry.functions.periods import month_start
from docketry.functions.text import is_not_blank
from docketry.operators.ordering import (
    Ordering,
    next_row,
    group_size,
    previous_row,
    row_number,
)
from docketry.operators.versions import month_end_spans, latest_per_key, totals_by_month
from docketry.plans.equipment.current import ITEM_KEY, VERSION_ORDER, item_versions
from docketry.sources.catalog import Sources, read_source
from docketry.sources.sinks import write_and_read_back

IN_REPAIR = "Ремонт"


def _dated_versions(spark: SparkSession, sources: Sources) -> DataFrame:
    return item_versions(read_source(spark, sources, "equipment")).filter(
        isnotnull("modified")
    )


def equipment_state_history(
    spark: SparkSession, sources: Sources, *, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each item's status, location and deleted flag, with contiguous intervals.

    ``valid_to`` is exclusive, and null for the current interval. Versions with the same timestamp are
    deduplicated by keeping the highest id.
    """
    state_cols = ["status_unit_name", "location_unit", "deleted"]
    source_versions = _dated_versions(spark, sources).select(
        ITEM_KEY, *VERSION_ORDER, *state_cols
    )
    item_ordering = Ordering.fit(source_versions, [ITEM_KEY], ["modified"])
    versions = item_ordering.annotate(
        latest_per_key(source_versions, [ITEM_KEY, "modified"], ["id"]),
        before=previous_row(*state_cols),
        version_no=row_number(),
        item_versions=group_size(),
    )
    state_changes = versions.filter(~col("before").eqNullSafe(struct(*state_cols)))
    intervals = item_ordering.annotate(
        state_changes, after=next_row("modified", "version_no")
    ).select(
        ITEM_KEY,
        col("modified").alias("valid_from"),
        col("after.modified").alias("valid_to"),
        *state_cols,
        (
            coalesce("after.version_no", col("item_versions") + 1) - col("version_no")
        ).alias("versions"),
    )
    return write_and_read_back(intervals, output)


def equipment_month_end_stock(
    spark: SparkSession,
    sources: Sources,
    *,
    as_of: datetime = AS_OF,
    since: date = FIRST_EQUIPMENT_DAY
) -> DataFrame:
    """Count each owner's items by category at the end of every month from ``since`` until ``as_of``."""
    group_cols = ["enterprise_owner_unit", "category"]
    in_repair = (
        col("status_unit_name").eqNullSafe(IN_REPAIR).cast("int").alias("in_repair")
    )
    versions = _dated_versions(spark, sources).select(
        ITEM_KEY, *VERSION_ORDER, *group_cols, in_repair, "deleted"
    )
    spans = month_end_spans(
        versions, ITEM_KEY, "modified", "id", since, month_start(as_of, -1)
    )
    return totals_by_month(
        spans.filter(~col("deleted")),
        group_cols,
        units=lit(1),
        in_repair=col("in_repair"),
    )


def equipment_movements(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count item moves per origin and destination; ``net_moves`` subtracts moves in the reverse direction."""
    item_locations = _dated_versions(spark, sources).filter(
        is_not_blank("location_unit")
    )
    item_locations = item_locations.select(
        ITEM_KEY, *VERSION_ORDER, col("location_unit").alias("to_location")
    )
    move_counts = (
        Ordering.fit(item_locations, [ITEM_KEY], VERSION_ORDER)
        .annotate(item_locations, before=previous_row("to_location"))
        .withColumn("from_location", col("before.to_location"))
        .filter(col("from_location") != col("to_location"))
        .groupBy("from_location", "to_location")
        .agg(
            count("*").alias("moves"),
            count_distinct(ITEM_KEY).alias("units"),
            F.max("modified").alias("last_moved"),
        )
    )
    location_pair_window = Window.partitionBy(
        sort_array(array("from_location", "to_location"))
    )
    return move_counts.withColumn(
        "net_moves", 2 * col("moves") - F.sum("moves").over(location_pair_window)
    )
