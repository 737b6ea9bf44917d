"""Lookup tables for the reporting tool. Both jobs also register their column builders as SQL UDFs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, lit, to_date, year

from docketry.functions.deadlines import reporting_day, year_label, yearly_deadline
from docketry.functions.links import document_anchor, document_url
from docketry.functions.periods import (
    format_dotted_date,
    previous_month_end,
    previous_month_start,
)
from docketry.functions.routines import register_sql_udfs
from docketry.plans.filings.staging import entity_name
from docketry.plans.status_log.events import EVENT_TIME_COL
from docketry.sources.catalog import Sources, read_source
from docketry.sources.sinks import write_and_read_back


def document_link_catalog(
    spark: SparkSession, sources: Sources, *, output: str | None = None
) -> DataFrame:
    """Build a catalogue with the URL and hyperlink of every document in the six document sources."""
    register_sql_udfs(spark)
    captions = {
        "resource_card": "resourcename",
        "equipment": "unit",
        "legal_entity": entity_name(),
        "filing": "registration_number",
        "org_structure": "shortpath",
        "approval": "type_project",
    }
    link_dfs = (
        read_source(spark, sources, name).select(
            lit(name).alias("source_table"),
            "id",
            document_url().alias("url"),
            document_anchor(text).alias("anchor"),
        )
        for name, text in captions.items()
    )
    return write_and_read_back(reduce(DataFrame.unionByName, link_dfs), output)


def report_period_calendar(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the reporting periods, deadline and labels for a run on each distinct date in the status log."""
    register_sql_udfs(spark)
    run_dates = (
        read_source(spark, sources, "status_event")
        .select(to_date(EVENT_TIME_COL).alias("as_of"))
        .dropna()
        .distinct()
    )
    last_year = year("as_of") - 1
    return run_dates.select(
        "as_of",
        previous_month_start("as_of").alias("month_from"),
        previous_month_end("as_of").alias("month_to"),
        format_dotted_date(reporting_day(last_year)).alias("period_date"),
        yearly_deadline(last_year).alias("norm_date"),
        date_add(yearly_deadline(last_year), 1).alias("vio_day"),
        year_label(last_year).alias("nrm_prd"),
    )
