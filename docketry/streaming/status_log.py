"""Live tables built from the status log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    to_date,
    when,
)

from docketry.functions.periods import interval_literal, time_bucket
from docketry.functions.text import is_not_blank
from docketry.operators.versions import latest_per_key
from docketry.plans.status_log.events import (
    ACTIVATED,
    DOCUMENT_COL,
    EDITOR_COL,
    EVENT_TIME_COL,
    filter_complete_events,
)
from docketry.sources.batch_tables import CounterTable, UpsertTable
from docketry.sources.catalog import Sources
from docketry.streaming.live_table import MicroBatch, LiveTable

LATE_AFTER = timedelta(hours=24)
SESSION_GAP = timedelta(minutes=30)


class DailyStatusCounts(LiveTable):
    """Distinct event counts per day and status. Stateful deduplication ensures each batch adds only new events."""

    streams = ("status_event",)

    def __init__(
        self, spark: SparkSession, sources: Sources, folder: str | None = None
    ):
        super().__init__(spark, sources, folder)
        schema = "event_day date, statuscode int, events bigint, late_events bigint"
        self.counts = CounterTable(
            spark, f"{self.folder}/counts", schema, ["event_day", "statuscode"]
        )

    def changes(self, status_event: DataFrame) -> DataFrame:
        is_late = col("loaded_at") - col(EVENT_TIME_COL) > interval_literal(LATE_AFTER)
        enriched = status_event.withColumns(
            {"event_day": to_date(EVENT_TIME_COL), "is_late": is_late}
        )
        events = enriched.filter(isnotnull(EVENT_TIME_COL)).select(
            "id", "event_day", "statuscode", "is_late"
        )
        return events.dropDuplicates(["id"])

    def apply(self, batch: MicroBatch) -> None:
        increments = (
            count("*").alias("events"),
            count_if("is_late").alias("late_events"),
        )
        self.counts.commit(
            batch.number, batch.rows.groupBy(*self.counts.keys).agg(*increments)
        )

    def read(self) -> DataFrame:
        return self.counts.read()


class CurrentStatus(LiveTable):
    """The latest event per document. It is kept in streaming state, so a late older event cannot overwrite it."""

    streams = ("status_event",)

    def __init__(
        self, spark: SparkSession, sources: Sources, folder: str | None = None
    ):
        super().__init__(spark, sources, folder)
        schema = f"""
            {DOCUMENT_COL} string, event_id bigint, statuscode int, changed_at timestamp_ntz, changed_by string,
            last_activation timestamp_ntz"""
        self.documents = UpsertTable(
            spark, f"{self.folder}/documents", schema, [DOCUMENT_COL]
        )

    def changes(self, status_event: DataFrame) -> DataFrame:
        renames = {
            "id": "event_id",
            EVENT_TIME_COL: "changed_at",
            EDITOR_COL: "changed_by",
        }
        events = (
            filter_complete_events(status_event)
            .drop("loaded_at")
            .withColumnsRenamed(renames)
        )
        last_activation = F.max(when(col("statuscode") == ACTIVATED, col("changed_at")))
        return latest_per_key(
            events,
            [DOCUMENT_COL],
            ["changed_at", "event_id"],
            last_activation=last_activation,
        )

    def apply(self, batch: MicroBatch) -> None:
        self.documents.commit(batch.number, batch.rows)

    def read(self) -> DataFrame:
        return self.documents.read()


class EditorSessions(LiveTable):
    """Sessions per editor, split wherever the gap between events exceeds ``SESSION_GAP``.

    New events are pre-aggregated into time buckets of that length, since events in one bucket always share a
    session. Even the busiest editor then has only a few rows per day to merge with the stored sessions. Spark's
    session window would sort all of an editor's events in one task, and cannot update a session once emitted.
    """

    streams = ("status_event",)

    def __init__(
        self, spark: SparkSession, sources: Sources, folder: str | None = None
    ):
        super().__init__(spark, sources, folder)
        schema = f"{EDITOR_COL} string, first_at timestamp_ntz, last_at timestamp_ntz, events bigint, activations bigint"
        self.sessions = UpsertTable(
            spark, f"{self.folder}/sessions", schema, [EDITOR_COL, "first_at"]
        )

    def changes(self, status_event: DataFrame) -> DataFrame:
        events = status_event.filter(
            is_not_blank(EDITOR_COL) & isnotnull(EVENT_TIME_COL)
        )
        return events.select(
            "id", EDITOR_COL, EVENT_TIME_COL, "statuscode"
        ).dropDuplicates(["id"])

    def apply(self, batch: MicroBatch) -> None:
        incoming = batch.rows.groupBy(
            EDITOR_COL, time_bucket(col(EVENT_TIME_COL), SESSION_GAP).alias("slot")
        ).agg(
            F.min(EVENT_TIME_COL).alias("first_at"),
            F.max(EVENT_TIME_COL).alias("last_at"),
            count("*").alias("events"),
            count_if(col("statuscode") == ACTIVATED).alias("activations"),
        )
        in_lookback = (
            col("last_at")
            >= batch.rows.agg(
                F.min(EVENT_TIME_COL) - interval_literal(SESSION_GAP)
            ).scalar()
        )
        stored = self.sessions.look_up(
            batch.rows.select(EDITOR_COL), before=batch.number, recent=in_lookback
        )
        intervals = incoming.unionByName(
            stored.withColumn("stored_start", col("first_at")), allowMissingColumns=True
        )
        changed_sessions = self._joined(intervals).filter("is_changed")

        # Sessions are keyed by start time, so delete the old keys of the sessions that were merged in.
        starts = array_union(array("first_at"), "stored_starts")
        updates = changed_sessions.withColumn("start", explode(starts))
        updates = updates.withColumns(
            {
                UpsertTable.REMOVED: col("start") != col("first_at"),
                "first_at": col("start"),
            }
        )
        self.sessions.commit(batch.number, updates)

    @staticmethod
    def _joined(intervals: DataFrame) -> DataFrame:
        editor_window = Window.partitionBy(EDITOR_COL).orderBy(
            "first_at", "stored_start"
        )
        prev_end = F.max("last_at").over(
            editor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = intervals.withColumn(
            "after_pause", col("first_at") - prev_end > interval_literal(SESSION_GAP)
        )
        session_no = count_if("after_pause").over(
            editor_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            flagged.withColumn("session_no", session_no)
            .groupBy(EDITOR_COL, "session_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("events").alias("events"),
                F.sum("activations").alias("activations"),
                collect_list("stored_start").alias("stored_starts"),
                bool_or(isnull("stored_start")).alias("is_changed"),
            )
        )

    def read(self) -> DataFrame:
        return self.sessions.read()


def stream_daily_status_counts(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Incrementally update the daily counts of status changes and of those that arrived more than a day late."""
    return DailyStatusCounts(spark, sources, output).catch_up(batches)


def stream_current_status(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Upsert each document's current status and last activation time from the status event stream."""
    return CurrentStatus(spark, sources, output).catch_up(batches)


def stream_editor_sessions(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Sessionize the status event stream by editor. A late event may merge two existing sessions."""
    return EditorSessions(spark, sources, output).catch_up(batches)
