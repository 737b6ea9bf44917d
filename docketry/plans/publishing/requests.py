"""Scheduled publishing of user-requested reports with custom parameters."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from docketry.functions.periods import Period, month_start, parse_date_parameter
from docketry.plans.access.report import update_period
from docketry.plans.filings.report import parse_reporting_year
from docketry.plans.filings.staging import get_reporting_year
from docketry.plans.publishing.reports import (
    ACCESS,
    DEADLINE,
    PRODUCTIVITY,
    ReportRules,
    read_validated_sources,
    get_report_definitions,
)
from docketry.rules import from_settings
from docketry.session import run_concurrently
from docketry.sources.catalog import Sources, read_folders
from docketry.sources.locations import exists
from docketry.sources.scratch import new_scratch_folder
from docketry.sources.sinks import publish_folder

REQUEST_LOG_SCHEMA = """
    run_date date, request_no int, published boolean, period_end date, row_count bigint, headline bigint,
    reason string"""
MAX_CONCURRENT_REQUESTS = 8


@dataclass(frozen=True)
class Request:
    """A report request, parsed from one line of the request file."""

    request_no: int
    report: str
    rules: Mapping[str, object] = field(default_factory=dict)
    first_day: str | None = None
    last_day: str | None = None
    reporting_day: str | None = None


def _read_requests(spark: SparkSession, path: str) -> list[dict]:
    requests = [
        json.loads(line) for (line,) in spark.read.text(path).collect() if line.strip()
    ]
    request_numbers = [
        request.get("request_no") if isinstance(request, dict) else None
        for request in requests
    ]
    if not all(type(number) is int for number in request_numbers) or len(
        set(request_numbers)
    ) < len(request_numbers):
        raise ValueError(f"every request in {path} needs a whole request_no of its own")
    return requests


def _resolve_period(
    spark: SparkSession, request: Request, as_of: datetime
) -> tuple[dict, date | None]:
    """Return the period options for the requested report and the period's end date."""
    has_date_range = request.first_day is not None or request.last_day is not None
    if (has_date_range and request.report != ACCESS) or (
        request.reporting_day is not None and request.report != DEADLINE
    ):
        raise ValueError(f"{request.report} does not take these days")
    if request.report == ACCESS:
        default_period = update_period(as_of)
        start = (
            default_period.start.date()
            if request.first_day is None
            else parse_date_parameter(spark, request.first_day)
        )
        end = (
            default_period.end.date()
            if request.last_day is None
            else parse_date_parameter(spark, request.last_day)
        )
        if not start <= end < date.max:
            raise ValueError(f"there is no period from {start} through {end}")
        return {"period": Period.of_days(start, end)}, end
    if request.report == DEADLINE:
        year = (
            get_reporting_year(as_of)
            if request.reporting_day is None
            else parse_reporting_year(spark, request.reporting_day)
        )
        return {"reporting_day": request.reporting_day}, date(year, 12, 31)
    return {}, (
        month_start(as_of) - timedelta(days=1)
        if request.report == PRODUCTIVITY
        else None
    )


def publish_requested_reports(
    spark: SparkSession,
    sources: Sources,
    *,
    requests: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish every report in a request file as of ``as_of`` (default: now) and return that day's request log entries.

    ``requests`` is a JSON Lines file. Each object has a ``request_no``, a ``report`` and, optionally, ``rules``
    overrides, ``first_day`` and ``last_day`` (access report) or ``reporting_day`` (deadline report), as dd.mm.yyyy.
    Each report is published atomically to ``output/reports/run_date=<day>/request_no=<n>`` and then recorded in
    ``output/request_log``. An invalid request is logged with a ``reason`` and does not block the others. A rerun on
    the same day skips requests that are already logged.
    """
    as_of = as_of or datetime.now()
    raw_requests = _read_requests(spark, requests)
    tables = read_validated_sources(spark, sources)
    output_dir = output or new_scratch_folder(spark)
    schema = StructType.fromDDL(REQUEST_LOG_SCHEMA)

    def process_request(settings: dict) -> None:
        partition_path = f"run_date={as_of.date()}/request_no={settings['request_no']}"
        if exists(spark, f"{output_dir}/request_log/{partition_path}"):
            return
        try:
            request = from_settings(Request, settings)
            rules = from_settings(ReportRules, {request.report: request.rules})
            options, period_end = _resolve_period(spark, request, as_of)
        except ValueError as error:
            rejection_cols = (
                lit(False).alias("published"),
                lit(str(error)).alias("reason"),
            )
            log_entry = spark.range(1, numPartitions=1).select(*rejection_cols)
        else:
            report = get_report_definitions(
                as_of,
                rules,
                f"{output_dir}/staging/{partition_path}/attempt={uuid4().hex}",
            )[request.report]
            metrics = report.publish(
                spark, tables, f"{output_dir}/reports/{partition_path}", **options
            )
            log_entry = metrics.withColumns(
                {"published": lit(True), "period_end": lit(period_end).cast("date")}
            )
        publish_folder(log_entry, f"{output_dir}/request_log/{partition_path}")

    for offset in range(0, len(raw_requests), MAX_CONCURRENT_REQUESTS):
        run_concurrently(
            spark,
            *(
                partial(process_request, settings)
                for settings in raw_requests[offset : offset + MAX_CONCURRENT_REQUESTS]
            ),
        )
    log_entries = read_folders(
        spark, [f"{output_dir}/request_log"] if raw_requests else [], schema
    )
    return log_entries.filter(col("run_date") == as_of.date()).select(*schema.names)
