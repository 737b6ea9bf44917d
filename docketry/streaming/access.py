"""Streaming version of the access update report."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from docketry.functions.periods import truncate_to_month
from docketry.operators.skew import spread_join
from docketry.plans.access.report import AccessRules, reported_cards, update_events
from docketry.plans.status_log.events import EDITOR_COL, EVENT_TIME_COL
from docketry.session import run_concurrently
from docketry.sources.batch_tables import AppendTable, CounterTable, UpsertTable
from docketry.sources.catalog import Sources
from docketry.sources.keyed_files import prune_by_keys, materialize_by_key
from docketry.streaming.live_table import MicroBatch, LiveTable

_CARD_MONTH_KEYS = ["unid", "report_month"]


class AccessUpdates(LiveTable):
    """An append-only table with one report line per qualifying event and card.

    An activation qualifies immediately. A decision that put the card in force is buffered in ``held`` until the
    card has a second activation in that month. Pre-aggregating by card and month before any join keeps a hot
    key's events from landing in a single task, as they would in a stateful operator keyed by card.
    """

    streams = ("status_event",)

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        folder: str | None = None,
        rules: AccessRules = AccessRules(),
    ):
        super().__init__(spark, sources, folder)
        self.rules = rules
        event_fields = f"report_month date, statuscode int, {EDITOR_COL} string"
        counts_schema = "unid string, report_month date, count bigint"
        self.activations = CounterTable(
            spark, f"{self.folder}/activations", counts_schema, _CARD_MONTH_KEYS
        )
        held_schema = f"event_id bigint, unid string, {event_fields}"
        self.held = UpsertTable(
            spark, f"{self.folder}/held", held_schema, ["event_id"], sought="unid"
        )
        self.lines = AppendTable(
            spark,
            f"{self.folder}/lines",
            f"event_id bigint, card_id bigint, {event_fields}",
        )

    @cached_property
    def cards(self) -> DataFrame:
        """Snapshot of the reported cards, taken on first access in this run."""
        cards = reported_cards(self.spark, self.sources, self.rules)
        return materialize_by_key(
            cards.select(col("id").alias("card_id"), "unid", "is_tracked"), "unid"
        )

    def changes(self, status_event: DataFrame) -> DataFrame:
        events = update_events(
            status_event.filter(isnotnull(EVENT_TIME_COL)), self.rules
        )
        events = events.withColumns(
            {"event_id": col("id"), "report_month": truncate_to_month(EVENT_TIME_COL)}
        )
        return events.select(*self.held.columns).dropDuplicates(["event_id"])

    def apply(self, batch: MicroBatch) -> None:
        is_activation = col("statuscode") == self.rules.activated
        activations = batch.rows.filter(is_activation)
        decisions = batch.rows.filter(~is_activation)
        self.activations.commit(
            batch.number, activations.groupBy(*_CARD_MONTH_KEYS).count()
        )
        is_recent = (
            col("report_month")
            >= batch.rows.agg(F.min("report_month").cast("string")).first()[0]
        )
        counts = self.activations.look_up(
            batch.rows.select(*_CARD_MONTH_KEYS),
            before=batch.number + 1,
            recent=is_recent,
        )
        reactivated = batch.keep(
            counts.filter(col("count") > 1).select(*_CARD_MONTH_KEYS)
        )

        released = self.held.look_up(reactivated, before=batch.number, recent=is_recent)
        pending = spread_join(
            decisions, reactivated, _CARD_MONTH_KEYS, "left_anti", probe=decisions
        )
        pending = pending.withColumn(UpsertTable.REMOVED, lit(False))
        held_changes = pending.unionByName(
            released.withColumn(UpsertTable.REMOVED, lit(True))
        )

        matched = spread_join(
            decisions, reactivated, _CARD_MONTH_KEYS, "left_semi", probe=decisions
        )
        qualifying = activations.unionByName(matched).unionByName(released)
        cards = prune_by_keys(self.cards, batch.rows, "unid")
        lines = spread_join(qualifying, cards, ["unid"], probe=batch.rows).filter(
            col("is_tracked") | is_activation
        )
        run_concurrently(
            self.spark,
            lambda: self.lines.commit(batch.number, lines),
            lambda: self.held.commit(batch.number, held_changes),
        )

    def read(self) -> DataFrame:
        return self.lines.read()


def stream_access_updates(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    batches: int = 3,
    rules: AccessRules = AccessRules(),
) -> DataFrame:
    """Stream the monthly access update lines. Unlike the batch report, this deduplicates events."""
    return AccessUpdates(spark, sources, output, rules).catch_up(batches)
