"""Base class for live tables: starts the streaming query and applies each micro-batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docketry.sources.catalog import Sources
from docketry.sources.scratch import materialize, new_scratch_folder, temporary_folder
from docketry.streaming.arrivals import read_source_stream

# State without a watermark outgrows the heap, so use the RocksDB state store unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. ``rows`` is materialized, so it can be reused without recomputation."""

    number: int
    rows: DataFrame
    scratch: str

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result is only valid while this batch is being applied."""
        return materialize(df, within=self.scratch)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class LiveTable(ABC):
    """A table stored under ``folder`` and updated incrementally from the sources named in ``streams``.

    ``folder`` also holds the streaming checkpoint, so restarting on the same folder resumes the query and
    requires the same rules. Without a folder, the table only lasts for the lifetime of the application.
    """

    streams: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, sources: Sources, folder: str | None = None
    ):
        self.spark = spark
        self.sources = sources
        self.folder = folder or new_scratch_folder(spark)

    @abstractmethod
    def changes(self, **streams: DataFrame) -> DataFrame:
        """Build the streaming transformation over the source streams. It runs in update output mode."""

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Apply a micro-batch of ``changes`` to the stored tables. A restart may replay the last batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""

    def start(self, streams: Mapping[str, DataFrame], **trigger) -> StreamingQuery:
        """Start the streaming query on ``streams``, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.changes(**streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        with _temporary_conf_defaults(self.spark, STATE_SETTINGS):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self, batches: int) -> DataFrame:
        """Process all available source data in roughly ``batches`` micro-batches and return the table."""
        staging_dir = f"{self.folder}/arrivals"
        streams = {
            name: read_source_stream(
                self.spark, self.sources, name, batches, staging_dir
            )
            for name in self.streams
        }
        self.start(streams, availableNow=True).awaitTermination()
        return self.read()

    def _on_batch(self, changes: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs its stateful operators once and in full, even on a replay that changes no table.
        # It also moves the remaining work out of the streaming session, where adaptive query execution is disabled.
        with temporary_folder(self.spark) as scratch:
            changes.write.parquet(f"{scratch}/changes")
            self.apply(
                MicroBatch(
                    batch_id,
                    self.spark.read.schema(changes.schema).parquet(
                        f"{scratch}/changes"
                    ),
                    scratch,
                )
            )
