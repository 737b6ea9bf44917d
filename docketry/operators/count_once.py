"""First-occurrence flags that let a reporting tool compute distinct counts with a plain sum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from docketry.operators.skew import spread_join


def flag_first_occurrences(
    df: DataFrame,
    *,
    item: str,
    owner: str,
    row_id: str,
    order: Sequence[Column | str],
    scope: Sequence[str] = (),
    probe: DataFrame | None = None,
) -> DataFrame:
    """Flag the first row per item and per owner, and attribute each item to the owner of its first row.

    Adds ``item_flag`` and ``owner_flag`` (1 or 0), ``owner_items`` (the number of items attributed to the row's
    owner) and ``total_items``. Rows are ordered by ``order``, with the unique ``row_id`` as the tiebreaker. Null
    counts as a single item or owner. Flags and counts are computed separately for each ``scope`` group.

    First rows and totals are aggregated and joined back, because window functions would send a hot owner's rows,
    or all rows for the grand total, to one task. ``probe`` is a cheaper DataFrame to sample for hot owners.
    """
    sort_key = struct(*order, row_id)
    first_per_item = (
        df.groupBy(*scope, item)
        .agg(min_by(struct(row_id, owner), sort_key).alias("first"))
        .select(*scope, "first.*", lit(1).alias("item_flag"))
    )
    item_counts = first_per_item.groupBy(*scope, owner).agg(
        count("*").alias("owner_items")
    )
    first_per_owner = df.groupBy(*scope, owner).agg(
        min_by(row_id, sort_key).alias("_first_row")
    )
    owner_stats = spread_join(
        first_per_owner, item_counts, [*scope, owner], "left", null_safe=True
    )
    totals = item_counts.groupBy(*scope).agg(F.sum("owner_items").alias("total_items"))
    if scope:
        owner_stats = spread_join(owner_stats, totals, scope, null_safe=True)
    else:
        owner_stats = owner_stats.withColumn("total_items", totals.scalar())

    flagged_df = df.join(first_per_item.select(row_id, "item_flag"), row_id, "left")
    flagged_df = spread_join(
        flagged_df,
        owner_stats,
        [*scope, owner],
        null_safe=True,
        probe=df if probe is None else probe,
    )
    return flagged_df.select(
        *df.columns,
        coalesce("item_flag", lit(0)).alias("item_flag"),
        (col(row_id) == col("_first_row")).cast("int").alias("owner_flag"),
        coalesce("owner_items", lit(0)).alias("owner_items"),
        "total_items",
    )
