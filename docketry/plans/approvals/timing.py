"""Approval turnaround times, signature wait times and the daily approval backlog."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    to_date,
    transform,
    when,
)

from docketry.defaults import AS_OF, FIRST_LOG_DAY
from docketry.functions.deadlines import confirmed_at
from docketry.functions.periods import elapsed_units, truncate_to_month
from docketry.operators.ordering import Ordering, group_size, row_number
from docketry.operators.skew import spread_join
from docketry.plans.approvals.visas import PROJECT
from docketry.sources.catalog import Sources, read_source

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds from ``start`` to ``end``, or null if either is null or ``end`` precedes ``start``."""
    return when(end >= start, elapsed_units(start, end, timedelta(seconds=1)))


def turnaround_seconds() -> Column:
    """Return seconds from creation to confirmation, or null if unconfirmed or confirmed before creation."""
    return seconds_between(col("created"), confirmed_at())


def approval_turnaround(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute the exact median, 90th percentile and mean turnaround time by type and confirmation month.

    Spark's exact percentile holds a whole group in memory, so the durations are ranked in slices instead.
    """
    group_cols = ["type_project", "report_month"]
    durations = (
        read_source(spark, sources, "approval")
        .withColumns(
            {
                "report_month": truncate_to_month("statconfirmdate"),
                "seconds": turnaround_seconds(),
            }
        )
        .filter(isnotnull("seconds"))
        .select(*group_cols, "seconds", "id")
    )
    ranked = Ordering.fit(durations, group_cols, ["seconds", "id"]).annotate(
        durations, rank=row_number(), size=group_size()
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("rank") >= percent * col("size"), col("seconds")))

    return ranked.groupBy(*group_cols).agg(
        count("*").alias("approvals"),
        percentile(50).alias("median_s"),
        percentile(90).alias("p90_s"),
        avg("seconds").alias("mean_s"),
    )


def approx_visa_wait_quantiles(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute approximate p50, p90 and p99 wait times from approval creation to signature, by type and level."""
    visas = read_source(spark, sources, "visa").select(
        "id", PROJECT, "currentlevel", "created"
    )
    approvals = read_source(spark, sources, "approval")
    start_times = approvals.select(
        col("unid").alias(PROJECT), "type_project", col("created").alias("started")
    )
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    estimates = percentile_approx("wait", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        spread_join(visas.distinct(), start_times, [PROJECT], probe=visas)
        .withColumn("wait", seconds_between(col("started"), col("created")))
        .filter(isnotnull("wait"))
        .groupBy("type_project", "currentlevel")
        .agg(
            count("*").alias("waits"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles))
        )
    )


def approval_daily_backlog(
    spark: SparkSession,
    sources: Sources,
    *,
    as_of: datetime = AS_OF,
    since: date = FIRST_LOG_DAY
) -> DataFrame:
    """Count opened, closed and still-open approvals per type and day, from ``since`` to ``as_of`` (exclusive).

    An approval confirmed before its creation is treated as closed on the day it was opened.
    """
    open_date = to_date("created")
    close_date = when(
        confirmed_at().isNotNull(), greatest(to_date(confirmed_at()), open_date)
    )

    def build_event(day: Column, opened: int, closed: int) -> Column:
        # Clamp earlier dates to the day before the range, so the range bounds the running sum's window size.
        report_day = when(day < lit(since), lit(since - timedelta(days=1))).otherwise(
            day
        )
        return struct(
            report_day.alias("report_day"),
            lit(opened).alias("opened"),
            lit(closed).alias("closed"),
        )

    approvals = read_source(spark, sources, "approval").filter(isnotnull("created"))
    events = approvals.select(
        "type_project",
        inline(array(build_event(open_date, 1, 0), build_event(close_date, 0, 1))),
    )
    date_spine = transform(
        sequence(lit(since), lit(as_of.date())), lambda day: build_event(day, 0, 0)
    )
    zero_fill_rows = (
        approvals.select("type_project")
        .distinct()
        .select("type_project", inline(date_spine))
    )
    daily_counts = (
        events.unionByName(zero_fill_rows)
        .filter(col("report_day") < lit(as_of.date()))
        .groupBy("report_day", "type_project")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    cumulative_window = (
        Window.partitionBy("type_project")
        .orderBy("report_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    backlog = F.sum(col("opened") - col("closed")).over(cumulative_window)
    return daily_counts.withColumn("backlog", backlog).filter(
        col("report_day") >= lit(since)
    )
