"""Streaming reserve statement filing status for each entity."""

from collections.abc import Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit
from pyspark.sql.streaming import StreamingQuery

from docketry.defaults import AS_OF
from docketry.functions.deadlines import NOT_FILED, violation_type, yearly_deadline
from docketry.operators.skew import spread_join
from docketry.plans.filings.staging import (
    ReserveRules,
    get_reporting_entities,
    get_reporting_year,
    filter_reserve_statements,
)
from docketry.sources.batch_tables import UpsertTable
from docketry.sources.catalog import Sources, read_source
from docketry.sources.keyed_files import prune_by_keys, materialize_by_key
from docketry.streaming.live_table import MicroBatch, LiveTable

# Streaming batch ids start at 0, so this orders the initial state before the first micro-batch.
_INITIAL_BATCH_ID = -1


class DeadlineStatusTable(LiveTable):
    """One row per entity required to file. All start as not filed; each batch upserts the entities it references."""

    streams = ("filing",)
    SCHEMA = """
        unid string, full_name string, name_key string, filings bigint, first_confirmed timestamp_ntz,
        violation_type int"""

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        folder: str | None = None,
        year: int = get_reporting_year(AS_OF),
        rules: ReserveRules = ReserveRules(),
    ):
        super().__init__(spark, sources, folder)
        self.year = year
        self.rules = rules
        self.statements = UpsertTable(
            spark, f"{self.folder}/statements", "unid string", ["unid"]
        )
        self.board = UpsertTable(
            spark,
            f"{self.folder}/board",
            self.SCHEMA,
            ["unid", "full_name"],
            sought="name_key",
        )

    @cached_property
    def parties(self) -> DataFrame:
        """Snapshot of the distinct party name keys per filing, taken on first access in this run."""
        parties = read_source(self.spark, self.sources, "filing_party")
        join_keys = parties.select(
            self.rules.key("parentdocunid"), self.rules.name_key("jur_person_name")
        )
        return materialize_by_key(join_keys.toDF("unid", "name_key").distinct(), "unid")

    def start(self, streams: Mapping[str, DataFrame], **trigger) -> StreamingQuery:
        self.board.commit(_INITIAL_BATCH_ID, self._opening_board())
        return super().start(streams, **trigger)

    def _opening_board(self) -> DataFrame:
        entities = get_reporting_entities(self.spark, self.sources, self.rules).accepted
        status_cols = {
            "name_key": self.rules.name_key("full_name"),
            "filings": lit(0),
            "first_confirmed": lit(None).cast("timestamp_ntz"),
            "violation_type": lit(NOT_FILED),
        }
        return entities.select("unid", "full_name").distinct().withColumns(status_cols)

    def changes(self, filing: DataFrame) -> DataFrame:
        statements = filter_reserve_statements(filing, [self.year], self.rules).accepted
        return self.rules.keyed(statements.select("unid", "statconfirmdate"), "unid")

    def apply(self, batch: MicroBatch) -> None:
        # Count each statement only on first arrival. A duplicate may still carry an earlier confirmation time.
        seen = self.statements.look_up(
            batch.rows.select("unid"), batch.number
        ).withColumn("is_first", lit(False))
        statements = batch.rows.groupBy("unid").agg(
            F.min("statconfirmdate").alias("confirmed")
        )
        statements = batch.keep(
            statements.join(seen, "unid", "left").fillna(True, "is_first")
        )
        self.statements.commit(batch.number, statements.filter("is_first"))

        by_party = spread_join(
            prune_by_keys(self.parties, statements, "unid"), statements, ["unid"]
        ).groupBy("name_key")
        updates = batch.keep(
            by_party.agg(
                count_if("is_first").alias("added"),
                F.min("confirmed").alias("confirmed"),
            )
        )
        entities = self.board.look_up(updates.select("name_key"), before=batch.number)
        first_confirmed = least("first_confirmed", "confirmed")
        status_cols = {
            "filings": col("filings") + col("added"),
            "first_confirmed": first_confirmed,
            "violation_type": violation_type(
                first_confirmed, yearly_deadline(lit(self.year))
            ),
        }
        self.board.commit(
            batch.number,
            spread_join(entities, updates, ["name_key"]).withColumns(status_cols),
        )

    def read(self) -> DataFrame:
        return self.board.read().drop("name_key")


def stream_deadline_board(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    batches: int = 3,
    rules: ReserveRules = ReserveRules(),
) -> DataFrame:
    """Update each entity's filing status for the previous year's reserve statement as filings arrive."""
    return DeadlineStatusTable(
        spark, sources, output, get_reporting_year(as_of), rules
    ).catch_up(batches)
