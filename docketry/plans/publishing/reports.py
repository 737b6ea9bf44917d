"""Definitions of the four reports, shared by the jobs that run them together."""

from collections.abc import Callable
from dataclasses import dataclass, fields, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from docketry.plans.access.report import AccessRules, access_update_report
from docketry.plans.approvals.productivity import (
    ProductivityRules,
    specialist_productivity_report,
)
from docketry.plans.equipment.inventory import (
    InventoryRules,
    equipment_inventory_report,
)
from docketry.plans.filings.report import reserve_deadline_report
from docketry.plans.filings.staging import ReserveRules
from docketry.plans.status_log.events import EDITOR_COL
from docketry.session import run_concurrently
from docketry.sources.catalog import Sources, read_source
from docketry.sources.locations import exists
from docketry.sources.schemas import SCHEMAS

ACCESS = "access_update_report"
INVENTORY = "equipment_inventory_report"
DEADLINE = "reserve_deadline_report"
PRODUCTIVITY = "specialist_productivity_report"


@dataclass(frozen=True)
class ReportRules:
    """Rules for all four reports, with each field named after its report."""

    access_update_report: AccessRules = AccessRules()
    equipment_inventory_report: InventoryRules = InventoryRules()
    reserve_deadline_report: ReserveRules = ReserveRules()
    specialist_productivity_report: ProductivityRules = ProductivityRules()

    def comparing(self, *, collated: bool) -> "ReportRules":
        """Return a copy with the ``collated`` text comparison setting applied to every report."""
        return ReportRules(
            *(
                replace(getattr(self, field.name), collated=collated)
                for field in fields(self)
            )
        )


@dataclass(frozen=True)
class Report:
    """A report's configured job, headline metric, subject column, and predicate identifying its detail rows."""

    job: Callable[..., DataFrame]
    headline: Column
    subject: str
    is_line: Column

    def publish(
        self, spark: SparkSession, sources: Sources, output_path: str, **options
    ) -> DataFrame:
        """Write the report unless its output already exists, and return its ``row_count`` and ``headline``."""
        output_exists = exists(spark, output_path)
        df = (
            spark.read.parquet(output_path)
            if output_exists
            else self.job(spark, sources, output=output_path, **options)
        )
        return df.agg(count("*").alias("row_count"), self.headline.alias("headline"))


def get_report_definitions(
    as_of: datetime, rules: ReportRules, staging: str | None = None
) -> dict[str, Report]:
    """Return the report definitions, keyed by name."""
    access = partial(
        access_update_report, as_of=as_of, rules=rules.access_update_report
    )
    inventory = partial(
        equipment_inventory_report, rules=rules.equipment_inventory_report
    )
    deadline = partial(
        reserve_deadline_report,
        as_of=as_of,
        staging=staging,
        rules=rules.reserve_deadline_report,
    )
    productivity = partial(
        specialist_productivity_report,
        as_of=as_of,
        rules=rules.specialist_productivity_report,
    )
    return {
        ACCESS: Report(access, F.sum("cnt"), EDITOR_COL, col("cnt") > 0),
        INVENTORY: Report(inventory, F.sum("cnt"), "location_unit", col("cnt") > 0),
        DEADLINE: Report(deadline, F.max("qty_vio"), "predpr", isnotnull("row_no")),
        PRODUCTIVITY: Report(
            productivity, F.sum("cnt"), "fio", isnotnull("project_unid")
        ),
    }


def read_validated_sources(
    spark: SparkSession, sources: Sources
) -> dict[str, DataFrame]:
    """Read all extracts up front, so that a malformed one fails the run before anything is written."""
    return dict(
        zip(
            SCHEMAS,
            run_concurrently(
                spark, *(partial(read_source, spark, sources, name) for name in SCHEMAS)
            ),
        )
    )
