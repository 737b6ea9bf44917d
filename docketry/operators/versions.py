"""Operators for versioned records: the latest row per key and month-end snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    months_between,
    sequence,
    struct,
)

from docketry.functions.periods import (
    start_of_day,
    timestamp_ntz_literal,
    truncate_to_month,
    month_start,
)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_cols`` (nulls sort oldest), with any extra per-key aggregates.

    Uses an aggregation instead of a window so that rows are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_cols)).alias("_newest")
    grouped = df.groupBy(*keys).agg(
        latest_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "_newest.*", *aggregates)


def month_end_spans(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    start_month: date,
    end_month: date,
) -> DataFrame:
    """Return each row that is the latest for its key at some month end, with the range of months it is valid for.

    ``from_month`` and ``through_month`` are inclusive month start dates, clamped to ``start_month`` and ``end_month``.
    """
    start_month = month_start(start_month)
    end_month = month_start(end_month)
    before_cutoff = df.filter(
        col(time_col) < timestamp_ntz_literal(start_of_day(month_start(end_month, 1)))
    )
    with_month = before_cutoff.withColumn(
        "from_month", greatest(truncate_to_month(time_col), lit(start_month))
    )
    monthly = latest_per_key(with_month, [key, "from_month"], [time_col, tiebreak_col])
    # Each key now has at most one row per month, so the number of months bounds the window partition size.
    next_from_month = lead("from_month").over(
        Window.partitionBy(key).orderBy("from_month")
    )
    return monthly.withColumn(
        "through_month", coalesce(add_months(next_from_month, -1), lit(end_month))
    )


def totals_by_month(
    spans: DataFrame, group_cols: Sequence[str], **measures: Column
) -> DataFrame:
    """Sum each measure per group for every ``report_month`` covered by a span.

    Identical spans are aggregated before being exploded into months, to avoid replicating each input row per month.
    """
    span_totals = spans.groupBy(*group_cols, "from_month", "through_month").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    max_offset = months_between("through_month", "from_month").cast("int")
    monthly = span_totals.withColumn("_shift", explode(sequence(lit(0), max_offset)))
    report_month = add_months("from_month", "_shift").alias("report_month")
    return monthly.groupBy(report_month, *group_cols).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
