"""Resource card jobs: replica deduplication, overdue cards and month-end status snapshots."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from docketry.defaults import AS_OF, FIRST_LOG_DAY
from docketry.functions.periods import timestamp_ntz_literal, month_start
from docketry.functions.text import is_not_blank
from docketry.operators.skew import spread_join
from docketry.operators.versions import month_end_spans, latest_per_key, totals_by_month
from docketry.plans.access.report import AccessRules
from docketry.plans.status_log.events import DOCUMENT_COL, EVENT_TIME_COL
from docketry.sources.catalog import Sources, read_source
from docketry.sources.sinks import write_and_read_back


def resource_card_replica_merge(
    spark: SparkSession, sources: Sources, *, output: str | None = None
) -> DataFrame:
    """Deduplicate card replicas, keeping the most recently modified, and flag cards whose replicas conflict."""
    content_cols = ["resourcetypecode", "resourcetypename", "resourcename"]
    cards = read_source(spark, sources, "resource_card").filter(is_not_blank("unid"))
    deduplicated = latest_per_key(
        cards.select("unid", "id", *content_cols, "server_name", "modified"),
        ["unid"],
        ["modified", "id"],
        copies=count("*"),
        # Struct comparison is null-safe per field, so min and max differ if and only if any two replicas differ.
        conflicting=F.min(struct(*content_cols)) != F.max(struct(*content_cols)),
    )
    return write_and_read_back(deduplicated.drop("modified"), output)


def overdue_resource_cards(
    spark: SparkSession,
    sources: Sources,
    *,
    as_of: datetime = AS_OF,
    max_idle_days: int = 180,
    rules: AccessRules = AccessRules(),
) -> DataFrame:
    """List cards of tracked types that were never activated or were last activated over ``max_idle_days`` ago."""
    latest_activity = (
        read_source(spark, sources, "status_event")
        .filter(col(EVENT_TIME_COL) <= timestamp_ntz_literal(as_of))
        .groupBy(col(DOCUMENT_COL).alias("unid"))
        .agg(
            F.max(
                when(col("statuscode") == rules.activated, col(EVENT_TIME_COL))
            ).alias("last_activation"),
            max_by("statuscode", struct(EVENT_TIME_COL, "id")).alias("last_status"),
        )
    )
    cards = (
        read_source(spark, sources, "resource_card")
        .filter(rules.is_tracked)
        .select("id", "unid")
    )
    idle_days = datediff(lit(as_of.date()), to_date("last_activation"))
    return (
        spread_join(cards, latest_activity, ["unid"], "left", probe=cards)
        .filter(idle_days.isNull() | (idle_days > max_idle_days))
        .select(
            col("id").alias("card_id"),
            "last_activation",
            idle_days.alias("idle_days"),
            "last_status",
        )
    )


def resource_status_month_end(
    spark: SparkSession,
    sources: Sources,
    *,
    as_of: datetime = AS_OF,
    since: date = FIRST_LOG_DAY,
) -> DataFrame:
    """Count cards by type and status at each month end between ``since`` and ``as_of``.

    Statuses are forward-filled through months without events. A card is counted from its first event onwards.
    """
    status_log = read_source(spark, sources, "status_event").filter(
        isnotnull("statuscode")
    )
    events = status_log.select(
        col(DOCUMENT_COL).alias("unid"), EVENT_TIME_COL, "id", "statuscode"
    )
    spans = month_end_spans(
        events, "unid", EVENT_TIME_COL, "id", since, month_start(as_of, -1)
    )
    card_counts = (
        read_source(spark, sources, "resource_card")
        .groupBy("unid", "resourcetypecode")
        .count()
    )
    return totals_by_month(
        spans.join(card_counts, "unid"),
        ["resourcetypecode", "statuscode"],
        cards=col("count"),
    )
