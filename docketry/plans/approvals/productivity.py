"""Productivity report: access specialists' first-level signatures on approvals confirmed in the previous month."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from docketry.defaults import AS_OF, FIRST_REPORT_MONTH, LATE_DAYS
from docketry.functions.links import anchor, document_anchor, document_url
from docketry.functions.periods import (
    in_months,
    truncate_to_month,
    month_start,
    month_starts,
)
from docketry.functions.text import fold_case, concat_with_space
from docketry.operators.count_once import flag_first_occurrences
from docketry.operators.placeholders import values_to_dataframe, with_group_placeholders
from docketry.operators.skew import spread_join
from docketry.plans.approvals.visas import PROJECT, SIGNER, filter_first_level
from docketry.plans.organisation.structure import ACCOUNT_COL
from docketry.rules import TextRules
from docketry.sources.catalog import Sources, read_source
from docketry.sources.period_table import PeriodTable
from docketry.sources.scratch import materialize, new_scratch_folder
from docketry.sources.sinks import write_and_read_back

# Abbreviated organisation paths of the access desk positions.
ACCESS_DESK_PATHS = ("ОРВ|СБ|Допуск|Начальник", "ОРВ|СБ|Допуск|Специалист")

# Document types that count towards access desk productivity.
ACCESS_DOCUMENT_TYPES = (
    "Руководство / инструкция администратора IT системы",
    "Паспорт объектового доступа",
    "Заявление о переводе сотрудника",
    "Заявление о приеме на работу",
    "Приказ / Распоряжение о создании / изменении структуры",
    "Приказ / Распоряжение об изменении структуры на основании решения Совета",
    "Заявление о назначении временно исполняющего обязанности",
    "Карточка IT работы",
    "Разрешение о прохождении практики на должности",
)


@dataclass(frozen=True)
class ProductivityRules(TextRules):
    """Business rules for which signer positions and document types the report includes."""

    position_paths: Sequence[str] = ACCESS_DESK_PATHS
    document_types: Sequence[str] = ACCESS_DOCUMENT_TYPES
    # The reporting tool matches this label exactly, so keep the misspelling.
    empty_label: str = "Докусменты не найдены"


def confirmed_approvals(
    spark: SparkSession, sources: Sources, months: list[date], rules: ProductivityRules
) -> DataFrame:
    """Return approvals of eligible types confirmed in ``months``, one row per matching ``approval_index`` row."""
    approvals = read_source(spark, sources, "approval")
    is_eligible_type = rules.is_any("type_project", *rules.document_types)
    eligible = approvals.filter(is_eligible_type & in_months("statconfirmdate", months))
    return eligible.join(read_source(spark, sources, "approval_index"), "id").select(
        "id",
        "unid",
        document_anchor("type_project").alias("link1"),
        "registration_number",
        "statconfirmdate",
    )


def desk_positions(
    spark: SparkSession, sources: Sources, rules: ProductivityRules
) -> DataFrame:
    """Return the ``org_structure`` rows on the configured paths, with the account as the signer join key."""
    positions = read_source(spark, sources, "org_structure").filter(
        rules.is_any("shortpath", *rules.position_paths)
    )
    return positions.select(
        rules.key(ACCOUNT_COL).alias(SIGNER),
        "shortpath",
        document_url().alias("position_url"),
    )


def _signature_lines(
    spark: SparkSession, sources: Sources, months: list[date], rules: ProductivityRules
) -> DataFrame:
    """Join visas to signer positions and confirmed approvals. Duplicates in any input fan out the result."""
    visas = filter_first_level(read_source(spark, sources, "visa")).select(
        PROJECT, SIGNER, "author_fio", "created"
    )
    approvals = confirmed_approvals(spark, sources, months, rules).drop("id")
    visas = rules.keyed(visas, SIGNER).withColumn("unid", rules.key(PROJECT))
    desk_visas = materialize(
        spread_join(visas, desk_positions(spark, sources, rules), [SIGNER], probe=visas)
    )
    return spread_join(
        desk_visas, rules.keyed(approvals, "unid"), ["unid"], probe=desk_visas
    ).select(
        truncate_to_month("statconfirmdate").alias("report_month"),
        col("author_fio").alias("fio"),
        anchor("position_url", concat_with_space("author_fio", "shortpath")).alias(
            "link_plus_fio"
        ),
        "link1",
        "registration_number",
        "statconfirmdate",
        col(PROJECT).alias("project_unid"),
        "created",
    )


def productivity_reports(
    spark: SparkSession, sources: Sources, months: list[date], rules: ProductivityRules
) -> DataFrame:
    """Build the reports for several months, keyed by ``report_month``, from a single read of the sources."""
    signatures = _signature_lines(spark, sources, months, rules)
    # Flag the earliest signature, breaking ties on the remaining columns. The id only distinguishes duplicate
    # rows, and is materialized so that every downstream read sees the same ids.
    order_cols = [
        isnull("created"),
        "created",
        *signatures.drop("report_month", "created").columns,
    ]
    signatures = materialize(
        signatures.withColumn("line_id", monotonically_increasing_id())
    )
    keyed = signatures.withColumns(
        {"project": rules.key("project_unid"), "person": rules.key("fio")}
    )
    flagged = flag_first_occurrences(
        keyed,
        item="project",
        owner="person",
        row_id="line_id",
        order=order_cols,
        scope=["report_month"],
    )
    report = flagged.select(
        "report_month",
        "fio",
        "link_plus_fio",
        col("item_flag").alias("cnt"),
        col("owner_flag").alias("cnt2"),
        "link1",
        "registration_number",
        "statconfirmdate",
        col("owner_items").alias("person_projects"),
        col("total_items").alias("total_projects"),
        "project_unid",
    )
    placeholder = {
        "fio": rules.empty_label,
        "cnt": 0,
        "cnt2": 0,
        "person_projects": 0,
        "total_projects": 0,
    }
    return with_group_placeholders(
        report,
        values_to_dataframe(spark, "report_month", months),
        placeholder,
        witness=signatures,
    )


def stage_confirmed_approvals(
    spark: SparkSession,
    sources: Sources,
    *,
    as_of: datetime = AS_OF,
    rules: ProductivityRules = ProductivityRules(),
) -> DataFrame:
    """Select the approvals eligible for the productivity report: indexed and confirmed in the previous month."""
    return confirmed_approvals(spark, sources, [month_start(as_of, -1)], rules)


def specialist_productivity_report(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    rules: ProductivityRules = ProductivityRules(),
) -> DataFrame:
    """List the specialists' first-level signatures on the projects confirmed in the month before ``as_of``.

    ``cnt`` is 1 on one row per project and ``cnt2`` on one row per person, so their sums are distinct counts. A
    project with several signers is credited to the earliest one.
    """
    return write_and_read_back(
        productivity_reports(spark, sources, [month_start(as_of, -1)], rules).drop(
            "report_month"
        ),
        output,
    )


def productivity_backfill(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    since: date = FIRST_REPORT_MONTH,
    revision: int = 1,
    late_days: int = LATE_DAYS,
    rules: ProductivityRules = ProductivityRules(),
) -> DataFrame:
    """Backfill the productivity report for each complete month from ``since`` and return projects per specialist.

    An existing month is rebuilt until ``late_days`` after month end, and after that only for a higher ``revision``.
    """
    table = PeriodTable(spark, output or new_scratch_folder(spark))
    target_months = month_starts(since, month_start(as_of, -1))
    table.rebuild(
        target_months,
        revision,
        as_of,
        late_days,
        lambda months: productivity_reports(spark, sources, months, rules),
    )
    return (
        table.read(target_months)
        .groupBy("report_month")
        .agg(
            count("*").alias("row_count"),
            F.sum("cnt").alias("projects"),
            F.sum("cnt2").alias("specialists"),
        )
        .withColumn("projects_per_specialist", try_divide("projects", "specialists"))
    )


def productivity_lost_projects(
    spark: SparkSession,
    sources: Sources,
    *,
    as_of: datetime = AS_OF,
    rules: ProductivityRules = ProductivityRules(),
) -> DataFrame:
    """List projects that specialists signed but that are missing from the report due to data quality issues.

    Each was confirmed in the report month, but every replica is excluded: it is ``not_indexed``, its type is
    eligible only when case and trailing spaces are ignored (``type_misspelled``), or both.
    """
    months = [month_start(as_of, -1)]
    matches_normalized_type = fold_case("type_project").isin(
        *(fold_case(lit(name)) for name in rules.document_types)
    )
    approvals = read_source(spark, sources, "approval").filter(
        in_months("statconfirmdate", months) & matches_normalized_type
    )
    index = (
        read_source(spark, sources, "approval_index")
        .distinct()
        .withColumn("indexed", lit(True))
    )
    not_indexed = isnull("indexed")
    misspelled = ~col("type_project").isin(*rules.document_types)
    by_project = approvals.join(index, "id", "left").groupBy(
        rules.key("unid").alias(PROJECT)
    )
    quality_flags = by_project.agg(
        bool_or(not_indexed).alias("not_indexed"),
        bool_or(misspelled).alias("type_misspelled"),
        bool_and(not_indexed | misspelled).alias("is_lost"),
    )
    visas = rules.keyed(
        filter_first_level(read_source(spark, sources, "visa")).select(
            "id", PROJECT, SIGNER
        ),
        PROJECT,
        SIGNER,
    )
    desk_signers = desk_positions(spark, sources, rules).select(SIGNER).distinct()
    grouped_visas = spread_join(
        visas, desk_signers, [SIGNER], "left_semi", probe=visas
    ).groupBy(PROJECT)
    excluded_projects = quality_flags.filter("is_lost").join(
        grouped_visas.agg(count_distinct("id").alias("visas")), PROJECT
    )
    return excluded_projects.select(
        col(PROJECT).alias("project_unid"), "not_indexed", "type_misspelled", "visas"
    )
