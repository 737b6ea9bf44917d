"""Live tables that join the approval and signature streams regardless of arrival order.

Both sides are persisted in state tables, with signatures aggregated per approval. A stream-stream join
would retain every signature in state and send all signatures for a hot approval key to a single task.
"""

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from docketry.defaults import AS_OF
from docketry.functions.deadlines import confirmed_at
from docketry.functions.periods import (
    interval_literal,
    start_of_day,
    timestamp_ntz_literal,
    truncate_to_month,
    time_bucket,
)
from docketry.operators.skew import spread_join
from docketry.plans.approvals.visas import PROJECT, SIGNER, filter_first_level
from docketry.session import run_concurrently
from docketry.sources.batch_tables import CounterTable, KeyedTable, UpsertTable
from docketry.sources.catalog import Sources, read_source
from docketry.sources.keyed_files import prune_by_keys, materialize_by_key
from docketry.streaming.live_table import MicroBatch, LiveTable

TIME_TO_SIGN = timedelta(hours=72)


class SignerProductivity(LiveTable):
    """Counts of distinct first-level visas and projects by signer and project confirmation month."""

    streams = ("visa", "approval")

    def __init__(
        self, spark: SparkSession, sources: Sources, folder: str | None = None
    ):
        super().__init__(spark, sources, folder)
        signatures_schema = f"unid string, {SIGNER} string, count bigint"
        self.signatures = CounterTable(
            spark, f"{self.folder}/signatures", signatures_schema, ["unid", SIGNER]
        )
        confirmations_schema = "unid string, report_month date"
        self.confirmations = UpsertTable(
            spark,
            f"{self.folder}/confirmations",
            confirmations_schema,
            ["unid", "report_month"],
        )
        counts_schema = (
            f"report_month date, {SIGNER} string, visas bigint, projects bigint"
        )
        self.counts = CounterTable(
            spark, f"{self.folder}/counts", counts_schema, ["report_month", SIGNER]
        )

    @cached_property
    def index(self) -> DataFrame:
        """Snapshot of the approval ids eligible for reporting, taken on first access in this run."""
        ids = read_source(self.spark, self.sources, "approval_index").distinct()
        return materialize_by_key(ids.toDF("approval_id"), "approval_id")

    def changes(self, visa: DataFrame, approval: DataFrame) -> DataFrame:
        visas = (
            filter_first_level(visa)
            .select("id", col(PROJECT).alias("unid"), SIGNER)
            .dropna()
            .dropDuplicates(["id"])
        )
        month = truncate_to_month(confirmed_at()).alias("report_month")
        confirmations = approval.select(
            col("id").alias("approval_id"), "unid", month
        ).dropna()
        return visas.unionByName(confirmations, allowMissingColumns=True)

    def apply(self, batch: MicroBatch) -> None:
        new_signatures = (
            batch.rows.filter(isnotnull("id")).groupBy("unid", SIGNER).count()
        )
        batch_keys = batch.rows.select("unid")
        prior_signatures = self.signatures.look_up(batch_keys, before=batch.number)
        prior_confirmations = self.confirmations.look_up(
            batch_keys, before=batch.number
        )
        indexed = batch.rows.join(
            prune_by_keys(self.index, batch.rows, "approval_id"),
            "approval_id",
            "left_semi",
        )
        confirmations = indexed.select(*self.confirmations.keys).distinct()
        new_confirmations = batch.keep(
            confirmations.join(
                prior_confirmations, self.confirmations.keys, "left_anti"
            )
        )

        def union_with_new_flag(new_df: DataFrame, prior_df: DataFrame) -> DataFrame:
            return new_df.withColumn("is_new", lit(True)).unionByName(
                prior_df.withColumn("is_new", lit(False))
            )

        signatures = union_with_new_flag(new_signatures, prior_signatures).groupBy(
            "unid", SIGNER
        )
        prior_count = F.sum(when(col("is_new"), 0).otherwise(col("count")))
        signatures = signatures.agg(
            F.sum("count").alias("visas"), prior_count.alias("earlier")
        )
        # Visas from prior batches are already counted, unless their project's confirmation is new in this batch.
        counted_visas = when(col("is_new"), 0).otherwise(col("earlier"))
        count_deltas = (
            spread_join(
                signatures,
                union_with_new_flag(new_confirmations, prior_confirmations),
                ["unid"],
            )
            .groupBy("report_month", SIGNER)
            .agg(
                F.sum(col("visas") - counted_visas).alias("visas"),
                count_if(counted_visas == 0).alias("projects"),
            )
            .filter(col("visas") > 0)
        )
        run_concurrently(
            self.spark,
            lambda: self.counts.commit(batch.number, count_deltas),
            lambda: self.signatures.commit(batch.number, new_signatures),
            lambda: self.confirmations.commit(batch.number, new_confirmations),
        )

    def read(self) -> DataFrame:
        return self.counts.read()


class _SigningTimes(KeyedTable):
    """First and last signature timestamps per project and time bucket of width ``TIME_TO_SIGN``."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "unid string, slot bigint, first_at timestamp_ntz, last_at timestamp_ntz"
        )
        super().__init__(spark, folder, schema, ["unid", "slot"])

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        )

    def add(self, batch_id: int, visas: DataFrame) -> None:
        """Aggregate and commit the ``created`` timestamps of a batch's visas."""
        ts = col("created")
        bucketed = visas.withColumns(
            {"slot": time_bucket(ts, TIME_TO_SIGN), "first_at": ts, "last_at": ts}
        )
        self.commit(batch_id, self._merge(bucketed))


class UnsignedApprovals(LiveTable):
    """Approvals due by ``until`` that have no first-level signature within ``TIME_TO_SIGN``.

    Every approval without such a signature is stored as an alert with its due time. A signature created within
    the signing window clears the alert, no matter how late the record arrives.
    """

    streams = ("approval", "visa")

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        folder: str | None = None,
        until: datetime = start_of_day(AS_OF),
    ):
        super().__init__(spark, sources, folder)
        self.until = until
        self.signing_times = _SigningTimes(spark, f"{self.folder}/signing_times")
        schema = "approval_id bigint, unid string, type_project string, created timestamp_ntz, due_at timestamp_ntz"
        self.alerts = UpsertTable(
            spark, f"{self.folder}/alerts", schema, ["approval_id"], sought="unid"
        )

    def changes(self, approval: DataFrame, visa: DataFrame) -> DataFrame:
        alert_cols = {
            "approval_id": col("id"),
            "due_at": col("created") + interval_literal(TIME_TO_SIGN),
        }
        approvals = (
            approval.filter(isnotnull("created"))
            .withColumns(alert_cols)
            .select(*self.alerts.columns)
        )
        visas = (
            filter_first_level(visa)
            .select(col(PROJECT).alias("unid"), "created")
            .dropna()
        )
        return approvals.unionByName(visas, allowMissingColumns=True)

    def apply(self, batch: MicroBatch) -> None:
        visas = batch.rows.filter(isnull("approval_id"))
        self.signing_times.add(batch.number, visas)
        signing_times = self.signing_times.look_up(
            batch.rows.select("unid"), before=batch.number + 1
        )

        new_approvals = batch.rows.filter(isnotnull("approval_id")).withColumn(
            "is_alert", lit(False)
        )
        open_alerts = self.alerts.look_up(visas.select("unid"), before=batch.number)
        candidates = new_approvals.unionByName(
            open_alerts.withColumn("is_alert", lit(True))
        )

        # The signing window spans the end of one bucket and the start of the next, so it contains a signature
        # if and only if it contains the first bucket's last signature or the second bucket's first signature.
        bucket = time_bucket(col("created"), TIME_TO_SIGN)
        first_in_window, last_in_window = (
            col(c).between(col("created"), col("due_at"))
            for c in ("first_at", "last_at")
        )
        alert_status = (
            spread_join(
                candidates.withColumn("slot", explode(array(bucket, bucket + 1))),
                signing_times,
                ["unid", "slot"],
                "left",
            )
            .groupBy(*candidates.columns)
            .agg(
                (count_if(first_in_window | last_in_window) > 0).alias(
                    UpsertTable.REMOVED
                )
            )
        )
        self.alerts.commit(
            batch.number,
            alert_status.filter(col("is_alert") == col(UpsertTable.REMOVED)),
        )

    def read(self) -> DataFrame:
        due_alerts = self.alerts.read().filter(
            col("due_at") <= timestamp_ntz_literal(self.until)
        )
        return due_alerts.select("approval_id", "type_project", "due_at")


def stream_signer_productivity(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Update monthly productivity per signer as signatures and confirmed approvals arrive independently."""
    return SignerProductivity(spark, sources, output).catch_up(batches)


def stream_unsigned_approvals(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    batches: int = 3,
) -> DataFrame:
    """Track approvals not signed within three days and return the alerts due by the start of the ``as_of`` day."""
    return UnsignedApprovals(
        spark, sources, output, until=start_of_day(as_of)
    ).catch_up(batches)
