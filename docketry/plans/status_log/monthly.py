"""Monthly detection of repeat activations and heavy-hitter documents in the status log."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
)

from docketry.functions.periods import truncate_to_month
from docketry.plans.status_log.events import ACTIVATED, DOCUMENT_COL, EVENT_TIME_COL
from docketry.sources.catalog import Sources, read_source


def repeat_activation_documents(spark: SparkSession, sources: Sources) -> DataFrame:
    """List, for each month, the documents with more than one activation row.

    ``distinct_events`` is 1 for a document that is listed only because of a duplicate delivery.
    """
    events = read_source(spark, sources, "status_event")
    return (
        events.filter((col("statuscode") == ACTIVATED) & isnotnull(EVENT_TIME_COL))
        .groupBy(truncate_to_month(EVENT_TIME_COL).alias("event_month"), DOCUMENT_COL)
        .agg(
            count("*").alias("activations"),
            count_distinct("id").alias("distinct_events"),
            F.min(EVENT_TIME_COL).alias("first_at"),
            F.max(EVENT_TIME_COL).alias("last_at"),
        )
        .filter(col("activations") > 1)
    )


def approx_busiest_documents(
    spark: SparkSession, sources: Sources, *, share: float = 0.01
) -> DataFrame:
    """Find the documents that account for at least ``share`` of a month's rows, and estimate their row counts.

    Every such document is returned, and none below half that share. The log is scanned once, and only one
    frequent-items sketch per task and month is shuffled.
    """
    # A sketch tracking n items has an error under 3.5 / n of the rows; this keeps it below a quarter of the share.
    max_items_tracked = math.ceil(16 / share)
    top_documents = call_function(
        "approx_top_k",
        col(DOCUMENT_COL),
        lit(math.ceil(2 / share)),
        lit(max_items_tracked),
    )
    return (
        read_source(spark, sources, "status_event")
        .filter(isnotnull(DOCUMENT_COL) & isnotnull(EVENT_TIME_COL))
        .groupBy(truncate_to_month(EVENT_TIME_COL).alias("event_month"))
        .agg(top_documents.alias("busiest"), count("*").alias("month_rows"))
        .select(
            "event_month",
            inline("busiest").alias(DOCUMENT_COL, "estimated_rows"),
            "month_rows",
        )
        .filter(col("estimated_rows") >= 0.75 * share * col("month_rows"))
    )
