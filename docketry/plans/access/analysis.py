"""Access update analysis: breakdowns by editor and month, and restatements due to late-arriving events."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_repeat,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_concat,
    map_from_arrays,
    map_from_entries,
    map_keys,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType

from docketry.defaults import AS_OF, FIRST_REPORT_MONTH
from docketry.functions.literals import array_literal
from docketry.functions.periods import TICK, timestamp_ntz_literal, month_starts
from docketry.functions.text import is_not_blank
from docketry.operators.tabulation import infer_pivot_columns, crosstab
from docketry.plans.access.report import (
    AccessRules,
    activated_cards,
    monthly_update_events,
    qualifying_pairs,
    reported_cards,
    update_events,
    update_period,
)
from docketry.plans.status_log.events import EDITOR_COL, EVENT_TIME_COL
from docketry.sources.catalog import Sources, read_source
from docketry.sources.scratch import materialize
from docketry.sources.sinks import write_and_read_back

UNSPECIFIED_KIND = "Не указано"
# Cap the column count because Spark query planning is slow on much wider tables.
KINDS_PER_TABLE = 1000


def _update_counts(
    cards: DataFrame,
    events: DataFrame,
    rules: AccessRules,
    period_cols: Sequence[str] = (),
) -> DataFrame:
    """Count report rows, as ``lines``, for each distinct pair of card and event rows.

    Both sides are pre-aggregated and their counts multiplied, so pass only the columns needed for grouping.
    """
    card_counts = cards.groupBy(*cards.columns).agg(count("*").alias("copies"))
    event_counts = events.groupBy(*events.columns).agg(count("*").alias("events"))
    pairs = qualifying_pairs(
        activated_cards(card_counts, events, rules, period_cols),
        event_counts,
        rules,
        period_cols,
        probe=events,
    )
    return pairs.withColumn("lines", col("copies") * col("events"))


def access_update_restatement(
    spark: SparkSession,
    sources: Sources,
    *,
    as_of: datetime = AS_OF,
    rules: AccessRules = AccessRules(),
) -> DataFrame:
    """List cards whose report row count increased because of events loaded after the period closed.

    One late-arriving activation can add several rows, since it may make on-time decisions eligible. The reported
    and restated figures are computed from per-document counts, without building the report rows.
    """
    period = update_period(as_of)
    events = update_events(
        read_source(spark, sources, "status_event").filter(
            period.covers(EVENT_TIME_COL)
        ),
        rules,
    )
    snapshot_filters = {
        "reported": col("loaded_at") <= timestamp_ntz_literal(period.end + TICK),
        "restated": lit(True),
    }

    def count_events(condition: Column) -> Column:
        activations = count_if(condition & (col("statuscode") == rules.activated))
        decisions = count_if(condition & (col("statuscode") == rules.put_in_force))
        eligible_decisions = when(activations > 1, decisions).otherwise(0)
        return struct(
            activations.alias("activations"), eligible_decisions.alias("decisions")
        )

    event_counts = events.groupBy("unid").agg(
        *(
            count_events(condition).alias(name)
            for name, condition in snapshot_filters.items()
        )
    )
    grouped_cards = reported_cards(spark, sources, rules).groupBy("unid")
    card_counts = grouped_cards.agg(
        count("*").alias("copies"), count_if("is_tracked").alias("tracked")
    )
    row_counts = {
        name: col(name)["activations"] * col("copies")
        + col(name)["decisions"] * col("tracked")
        for name in snapshot_filters
    }
    return (
        event_counts.join(card_counts, "unid")
        .withColumns(row_counts)
        .select(
            "unid",
            *snapshot_filters,
            (col("restated") - col("reported")).alias("added"),
        )
        .filter(col("added") != 0)
    )


def access_update_editor_crosstab(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    rules: AccessRules = AccessRules(),
) -> DataFrame:
    """Count updates per editor, pivoted on the resource kinds found in the data.

    The written table has one column per kind. Above 1,000 kinds it is split into ``<output>_2`` and so on, each
    part totalling its own columns. The returned DataFrame holds all cells in a map column, so its schema is fixed.
    """
    status_log = read_source(spark, sources, "status_event").filter(
        update_period(as_of).covers(EVENT_TIME_COL)
    )
    events = update_events(status_log, rules).select("unid", "statuscode", EDITOR_COL)
    kind = when(is_not_blank("resourcetypename"), col("resourcetypename")).otherwise(
        UNSPECIFIED_KIND
    )
    cards = reported_cards(spark, sources, rules).select(
        "unid", "is_tracked", kind.alias("kind")
    )
    counts = materialize(
        _update_counts(cards, events, rules)
        .groupBy(EDITOR_COL, "kind")
        .agg(F.sum("lines").alias("cnt"))
    )

    pivot_cols = list(
        infer_pivot_columns(counts, "kind", reserved=[EDITOR_COL, "updates"]).items()
    )
    for part, offset in enumerate(range(0, len(pivot_cols) or 1, KINDS_PER_TABLE), 1):
        pivoted = crosstab(
            counts,
            EDITOR_COL,
            "kind",
            dict(pivot_cols[offset : offset + KINDS_PER_TABLE]),
            "cnt",
            "updates",
        )
        write_and_read_back(
            pivoted, f"{output.rstrip('/')}_{part}" if output and part > 1 else output
        )

    counts_by_kind = map_from_entries(collect_list(struct("kind", "cnt"))).alias(
        "filled"
    )
    editor_totals = counts.groupBy(EDITOR_COL).agg(
        counts_by_kind, F.sum("cnt").alias("updates")
    )
    missing_kinds = array_except(
        array_literal([kind for kind, _ in pivot_cols], StringType()),
        map_keys("filled"),
    )
    zero_counts = map_from_arrays(
        missing_kinds, array_repeat(lit(0).cast("bigint"), size(missing_kinds))
    )
    return editor_totals.select(
        EDITOR_COL, map_concat("filled", zero_counts).alias("cells"), "updates"
    )


def access_update_monthly_indicator(
    spark: SparkSession,
    sources: Sources,
    *,
    as_of: datetime = AS_OF,
    since: date = FIRST_REPORT_MONTH,
    rules: AccessRules = AccessRules(),
) -> DataFrame:
    """Count reported updates and distinct updated resources per month and resource type.

    The report counts events, so one frequently updated card can dominate the metric. ``busiest_share`` is the
    fraction of updates that come from the most updated resource.
    """
    events = monthly_update_events(
        read_source(spark, sources, "status_event"), month_starts(since, as_of), rules
    )
    cards = reported_cards(spark, sources, rules).select(
        "unid", "is_tracked", "resource_type"
    )
    counts = _update_counts(
        cards,
        events.select("report_month", "unid", "statuscode"),
        rules,
        ["report_month"],
    )
    group_cols = ["report_month", "resource_type"]
    per_resource = counts.groupBy(*group_cols, "unid").agg(
        F.sum("lines").alias("lines")
    )
    return per_resource.groupBy(*group_cols).agg(
        F.sum("lines").alias("updates"),
        count("*").alias("resources"),
        (F.max("lines") / F.sum("lines")).alias("busiest_share"),
    )
