"""Jobs that depend on event order within a document. The log may be heavily skewed towards one document."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, struct, when

from docketry.functions.periods import elapsed_units
from docketry.operators.numbering import number_distinct_rows
from docketry.operators.ordering import (
    Ordering,
    group_size,
    last_non_null,
    previous_row,
    row_number,
)
from docketry.plans.status_log.events import (
    ACTIVATED,
    DOCUMENT_COL,
    EVENT_TIME_COL,
    PUT_IN_FORCE,
    filter_complete_events,
)
from docketry.sources.catalog import Sources, read_source

MILLISECOND = timedelta(milliseconds=1)


def status_event_register(spark: SparkSession, sources: Sources) -> DataFrame:
    """Assign consecutive row numbers to distinct events, globally and per document, with both totals on each row.

    Events are ordered by time (nulls first), then by id. Events without a document are numbered as one group.
    """
    events = read_source(spark, sources, "status_event").select(
        "id", DOCUMENT_COL, EVENT_TIME_COL
    )
    numbered_events = number_distinct_rows(events, [EVENT_TIME_COL], "id", "entry_no")
    by_document = Ordering.fit(numbered_events, [DOCUMENT_COL], ["entry_no"])
    register = by_document.annotate(
        numbered_events, document_entry_no=row_number(), document_events=group_size()
    )
    return register.withColumn("total_events", numbered_events.agg(count("*")).scalar())


def status_transition_times(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count the transitions between each pair of statuses and measure the dwell time before them.

    Any two consecutive events of a document form a transition, even if the status is unchanged.
    """
    events = filter_complete_events(read_source(spark, sources, "status_event")).select(
        "id", DOCUMENT_COL, EVENT_TIME_COL, "statuscode"
    )
    by_document = Ordering.fit(events, [DOCUMENT_COL], [EVENT_TIME_COL, "id"])
    transitions = by_document.annotate(
        events.distinct(), before=previous_row("statuscode", EVENT_TIME_COL)
    ).dropna(subset="before")
    dwell_ms = elapsed_units(
        col("before")[EVENT_TIME_COL], col(EVENT_TIME_COL), MILLISECOND
    )
    return transitions.groupBy(
        col("before.statuscode").alias("from_status"),
        col("statuscode").alias("to_status"),
    ).agg(
        count("*").alias("transitions"),
        count_distinct(DOCUMENT_COL).alias("documents"),
        avg(dwell_ms).alias("mean_ms"),
        F.max(dwell_ms).alias("max_ms"),
    )


def in_force_to_activation_lag(spark: SparkSession, sources: Sources) -> DataFrame:
    """Match each activation to its document's latest put-in-force event at or before it, and compute the lag.

    ``in_force_id`` and ``lag_ms`` are null if there is no match. This as-of join runs as one ordered pass over both
    event types, which avoids a per-document cross product.
    """
    events = (
        filter_complete_events(read_source(spark, sources, "status_event"))
        .filter(col("statuscode").isin(ACTIVATED, PUT_IN_FORCE))
        .select(
            "id",
            DOCUMENT_COL,
            EVENT_TIME_COL,
            (col("statuscode") == ACTIVATED).alias("is_activation"),
        )
    )
    # Put-in-force events sort first on timestamp ties, so they match regardless of id.
    by_document = Ordering.fit(
        events, [DOCUMENT_COL], [EVENT_TIME_COL, "is_activation", "id"]
    )
    in_force_event = when(~col("is_activation"), struct("id", EVENT_TIME_COL))
    activations = by_document.annotate(
        events.distinct(), decision=last_non_null(in_force_event)
    ).filter("is_activation")
    return activations.select(
        col("id").alias("activation_id"),
        DOCUMENT_COL,
        col("decision.id").alias("in_force_id"),
        elapsed_units(
            col("decision")[EVENT_TIME_COL], col(EVENT_TIME_COL), MILLISECOND
        ).alias("lag_ms"),
    )
