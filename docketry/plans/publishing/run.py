"""Publish all four reports in a single run."""

from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketry.defaults import AS_OF
from docketry.plans.publishing.reports import (
    Report,
    ReportRules,
    read_validated_sources,
    get_report_definitions,
)
from docketry.session import run_concurrently
from docketry.sources.catalog import Sources
from docketry.sources.locations import exists
from docketry.sources.scratch import new_scratch_folder
from docketry.sources.sinks import publish_folder

RUN_LOG_SCHEMA = "report string, run_date date, row_count bigint, headline bigint"


def read_run_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the log of completed reports for all runs published under ``output_dir``."""
    log_entries = spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{output_dir}/run_log")
    return log_entries.select("report", "run_date", "row_count", "headline")


def report_run_publish(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    rules: ReportRules = ReportRules(),
) -> DataFrame:
    """Publish the four reports for one run date and return the run log entries with each report's headline metric.

    Each report is published atomically to ``output/<report>/run_date=<day>`` and then recorded in ``output/run_log``.
    A rerun skips completed work. The deadline report's staged datasets and rejected rows are kept
    under ``output/staging``. Nothing is written unless all sources have their declared columns.
    """
    tables = read_validated_sources(spark, sources)
    output_dir = output or new_scratch_folder(spark)
    run_date = as_of.date()
    reports = get_report_definitions(
        as_of, rules, f"{output_dir}/staging/run_date={run_date}/attempt={uuid4().hex}"
    )

    def publish_report(name: str, report: Report) -> None:
        log_entry_path = f"{output_dir}/run_log/run_date={run_date}/report={name}"
        if not exists(spark, log_entry_path):
            publish_folder(
                report.publish(
                    spark, tables, f"{output_dir}/{name}/run_date={run_date}"
                ),
                log_entry_path,
            )

    run_concurrently(
        spark,
        *(partial(publish_report, name, report) for name, report in reports.items()),
    )
    return read_run_log(spark, output_dir).filter(col("run_date") == run_date)
