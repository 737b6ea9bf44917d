"""Incrementally load the status log into a table partitioned by event month."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    to_date,
    unix_date,
)
from pyspark.sql.types import StructType

from docketry.functions.periods import truncate_to_month
from docketry.plans.status_log.events import DOCUMENT_COL, EVENT_TIME_COL
from docketry.session import run_concurrently
from docketry.sources.batch_tables import AppendTable
from docketry.sources.catalog import Sources, read_folders, read_source
from docketry.sources.deliveries import load_in_batches
from docketry.sources.locations import exists
from docketry.sources.schemas import SCHEMAS
from docketry.sources.scratch import new_scratch_folder
from docketry.sources.sinks import publish_partitions


class EventLogStore:
    """Store events under ``folder/events``, one per id, and those without a timestamp under ``folder/quarantine``.

    Merges are idempotent because they append only new ids. A batch can be replayed at any point, even after a
    partial write, and month partitions without new events are left untouched.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = f"{folder}/events"
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", SCHEMAS["status_event"]
        )

    def read(self) -> DataFrame:
        """Read the stored events with their ``event_month`` partition column."""
        schema = StructType.fromDDL(
            f"{SCHEMAS['status_event']}, event_month date, load string"
        )
        return read_folders(
            self.spark, [self.folder] if exists(self.spark, self.folder) else [], schema
        ).drop("load")

    def merge(self, batch_df: DataFrame) -> None:
        """Append the batch's new events, quarantining those without a timestamp."""
        run_concurrently(
            self.spark,
            lambda: self._add(
                batch_df.filter(isnotnull(EVENT_TIME_COL)).withColumn(
                    "event_month", truncate_to_month(EVENT_TIME_COL)
                )
            ),
            lambda: self._set_aside(batch_df.filter(isnull(EVENT_TIME_COL))),
        )

    def _add(self, events: DataFrame) -> None:
        # Duplicates share an event time, so only ids in the batch's month partitions need to be read.
        month = col("event_month").cast("string")
        existing_events = self.read().filter(
            month.isin(
                [value for (value,) in events.select(month).distinct().collect()]
            )
        )
        new_events = (
            events.distinct()
            .join(existing_events, "id", "left_anti")
            .hint("rebalance", "event_month")
        )
        publish_partitions(
            new_events, self.folder, "event_month", lambda _: f"load={uuid4()}"
        )

    def _set_aside(self, undated_events: DataFrame) -> None:
        new_events = undated_events.distinct().join(
            self.quarantine.read(), "id", "left_anti"
        )
        self.quarantine.commit(self.quarantine.next_batch(), new_events)


def status_log_incremental_load(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Merge newly arrived events into the stored log and return a monthly summary.

    An event is late if it was loaded in a month after its event month.
    """
    output_dir = output or new_scratch_folder(spark)
    store = EventLogStore(spark, output_dir)
    events = read_source(spark, sources, "status_event")
    arrival_day = unix_date(to_date("loaded_at"))
    load_in_batches(
        events, "loaded_at", arrival_day, batches, f"{output_dir}/progress", store.merge
    )
    return (
        store.read()
        .groupBy("event_month")
        .agg(
            count("*").alias("events"),
            count_distinct(DOCUMENT_COL).alias("documents"),
            count_if(truncate_to_month("loaded_at") > col("event_month")).alias(
                "late_events"
            ),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
