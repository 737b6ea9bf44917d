"""Access update report: one row per status event that counts as a resource update."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from docketry.defaults import AS_OF, FIRST_REPORT_MONTH, LATE_DAYS
from docketry.functions.links import document_anchor
from docketry.functions.periods import (
    Period,
    in_months,
    truncate_to_month,
    month_start,
    month_starts,
)
from docketry.functions.text import recode
from docketry.operators.placeholders import (
    values_to_dataframe,
    with_placeholder_if_empty,
    with_group_placeholders,
)
from docketry.operators.skew import spread_join
from docketry.plans.status_log.events import (
    ACTIVATED,
    DOCUMENT_COL,
    EDITOR_COL,
    EVENT_TIME_COL,
    PUT_IN_FORCE,
)
from docketry.rules import TextRules
from docketry.sources.catalog import Sources, read_source
from docketry.sources.period_table import PeriodTable
from docketry.sources.scratch import materialize, new_scratch_folder
from docketry.sources.sinks import write_and_read_back

# Labels for the resource type codes. The reporting tool matches them exactly, so keep the leading space and spelling.
TYPE_LABELS = {
    "1": "Информационный доступ",
    "2": "Объектовый доступ",
    "3": " Удаленный доступ",
}
UNKNOWN_TYPE_LABEL = "Вкладка тип ресурса отсутсвует"
EMPTY_LABEL = "Документы не найдены"


@dataclass(frozen=True)
class AccessRules(TextRules):
    """Business rules for which events count as updates and how report rows are labelled.

    Every activation counts. Put-in-force decisions also count if the resource has a tracked type and was
    activated more than once in the period. With ``strict``, untracked types are excluded entirely.
    """

    activated: int = ACTIVATED
    put_in_force: int = PUT_IN_FORCE
    tracked_types: Sequence[str] = ("1", "2")
    strict: bool = False
    type_labels: Mapping[str, str] = field(default_factory=TYPE_LABELS.copy)
    unknown_type_label: str = UNKNOWN_TYPE_LABEL
    empty_label: str = EMPTY_LABEL

    @property
    def is_tracked(self) -> Column:
        """Predicate that matches cards of a tracked type."""
        return self.is_any("resourcetypecode", *self.tracked_types)

    @property
    def placeholder(self) -> dict[str, object]:
        """Placeholder row for a period with no updates."""
        return {"resource_type": self.empty_label, "cnt": 0}


def update_period(as_of: datetime) -> Period:
    """Return the month before ``as_of`` plus one day, since updates on the 1st still count towards that month."""
    return Period.of_days(month_start(as_of, -1), month_start(as_of))


def update_events(status_log: DataFrame, rules: AccessRules) -> DataFrame:
    """Select activation and put-in-force events, renaming the document column to the card join key, ``unid``."""
    events = status_log.filter(
        col("statuscode").isin(rules.activated, rules.put_in_force)
        & isnotnull(DOCUMENT_COL)
    )
    return rules.keyed(events.withColumnRenamed(DOCUMENT_COL, "unid"), "unid")


def monthly_update_events(
    status_log: DataFrame, months: list[date], rules: AccessRules
) -> DataFrame:
    """Return ``update_events`` for the given calendar months, with a ``report_month`` column."""
    events = update_events(status_log.filter(in_months(EVENT_TIME_COL, months)), rules)
    return events.withColumn("report_month", truncate_to_month(EVENT_TIME_COL))


def reported_cards(
    spark: SparkSession, sources: Sources, rules: AccessRules
) -> DataFrame:
    """Read the cards eligible for the report, with their display columns and an ``is_tracked`` flag."""
    cards = read_source(spark, sources, "resource_card").select(
        "id",
        rules.key("unid").alias("unid"),
        recode(
            rules.key("resourcetypecode"), rules.type_labels, rules.unknown_type_label
        ).alias("resource_type"),
        "resourcetypename",
        document_anchor("resourcename").alias("link"),
        rules.is_tracked.alias("is_tracked"),
    )
    return cards.filter("is_tracked") if rules.strict else cards


def activated_cards(
    cards: DataFrame,
    events: DataFrame,
    rules: AccessRules,
    period_cols: Sequence[str] = (),
) -> DataFrame:
    """Return cards with an activation (and so at least one report row), flagging whether their decisions count.

    ``events`` holds the ``update_events`` for one period, or for several periods identified by ``period_cols``.
    Computing the flag on the card side means the events, which may be skewed by document, need only one join.
    """
    activation_counts = (
        events.filter(col("statuscode") == rules.activated)
        .groupBy(*period_cols, "unid")
        .count()
    )
    activated = spread_join(cards, activation_counts, ["unid"])
    return activated.withColumn(
        "counts_decisions", col("is_tracked") & (col("count") > 1)
    )


def qualifying_pairs(
    activated: DataFrame,
    events: DataFrame,
    rules: AccessRules,
    period_cols: Sequence[str],
    probe: DataFrame,
) -> DataFrame:
    """Join events to activated cards and keep the pairs that qualify as report rows."""
    pairs = spread_join(events, activated, [*period_cols, "unid"], probe=probe)
    return pairs.filter(
        (col("statuscode") == rules.activated) | col("counts_decisions")
    )


def _build_report_lines(
    activated: DataFrame,
    events: DataFrame,
    rules: AccessRules,
    period_cols: Sequence[str] = (),
) -> DataFrame:
    pairs = qualifying_pairs(
        activated,
        events.select(*period_cols, "unid", "statuscode", EDITOR_COL),
        rules,
        period_cols,
        probe=events,
    )
    return pairs.select(
        *period_cols,
        "resource_type",
        "resourcetypename",
        "link",
        EDITOR_COL,
        lit(1).alias("cnt"),
    )


def access_update_report(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    period: Period | None = None,
    rules: AccessRules = AccessRules(),
) -> DataFrame:
    """List the resources updated in a period, one row per event. The sum of ``cnt`` is the reported metric.

    Repeated events and card replicas are not deduplicated. ``period`` defaults to the reporting period
    for ``as_of``.
    """
    status_log = read_source(spark, sources, "status_event")
    events = update_events(
        status_log.filter((period or update_period(as_of)).covers(EVENT_TIME_COL)),
        rules,
    )
    events = materialize(events.select("unid", "statuscode", EDITOR_COL))
    activated = materialize(
        activated_cards(reported_cards(spark, sources, rules), events, rules)
    )
    return write_and_read_back(
        with_placeholder_if_empty(
            _build_report_lines(activated, events, rules),
            rules.placeholder,
            witness=activated,
        ),
        output,
    )


def access_update_report_strict(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    rules: AccessRules = AccessRules(),
) -> DataFrame:
    """Build the access update report for tracked resource types only, as the written specification requires."""
    return access_update_report(
        spark, sources, output=output, as_of=as_of, rules=replace(rules, strict=True)
    )


def access_update_backfill(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    since: date = FIRST_REPORT_MONTH,
    revision: int = 1,
    late_days: int = LATE_DAYS,
    rules: AccessRules = AccessRules(),
) -> DataFrame:
    """Backfill the access update report for each calendar month from ``since`` through ``as_of``.

    An existing month is rebuilt until ``late_days`` after month end, and after that only for a higher ``revision``.
    """

    def build_reports(months: list[date]) -> DataFrame:
        events = monthly_update_events(
            read_source(spark, sources, "status_event"), months, rules
        )
        activated = activated_cards(
            reported_cards(spark, sources, rules), events, rules, ["report_month"]
        )
        report = _build_report_lines(activated, events, rules, ["report_month"])
        all_months = values_to_dataframe(spark, "report_month", months)
        return with_group_placeholders(
            report, all_months, rules.placeholder, witness=activated
        )

    table = PeriodTable(spark, output or new_scratch_folder(spark))
    target_months = month_starts(since, as_of)
    table.rebuild(target_months, revision, as_of, late_days, build_reports)
    return table.read(target_months)
