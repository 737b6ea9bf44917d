"""Deadline compliance jobs: violation classification, rankings, notices and repeat violators."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from docketry.defaults import AS_OF, FIRST_REPORTING_YEAR
from docketry.functions.deadlines import (
    LATE,
    NOT_FILED,
    ON_TIME,
    UNCONFIRMED,
    confirmed_at,
    filing_deadline,
    severity,
    severity_points,
    violation_type,
)
from docketry.functions.text import LIST_SEPARATOR, is_blank, is_not_blank
from docketry.operators.numbering import with_rank
from docketry.operators.ordering import Ordering
from docketry.operators.skew import spread_join
from docketry.plans.filings.staging import (
    ReserveRules,
    get_reporting_entities,
    get_reporting_year,
    filter_reserve_statements,
    stage_finance_heads,
    statement_conditions,
    classify_statement_violation,
    join_parties,
)
from docketry.plans.organisation.structure import ACCOUNT_COL
from docketry.session import run_concurrently
from docketry.sources.catalog import Sources, read_source
from docketry.sources.locations import child_location
from docketry.sources.scratch import materialize
from docketry.sources.sinks import write_and_read_back


def filing_deadline_classes(
    spark: SparkSession, sources: Sources, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify every filing, of any type and period, against its own deadline.

    For unconfirmed filings, ``days_late`` is measured up to ``as_of``.
    """
    deadline = filing_deadline("period_date")
    violation = violation_type(confirmed_at(), deadline)
    end_date = coalesce(to_date(confirmed_at()), lit(as_of.date()))
    return (
        read_source(spark, sources, "filing")
        .filter(isnotnull("period_date"))
        .select(
            "id",
            "type_project",
            deadline.alias("deadline"),
            violation.alias("violation_type"),
            severity(violation).alias("severity"),
            greatest(datediff(end_date, deadline), lit(0)).alias("days_late"),
        )
    )


def filing_copy_conflicts(
    spark: SparkSession,
    sources: Sources,
    *,
    as_of: datetime = AS_OF,
    rules: ReserveRules = ReserveRules(),
) -> DataFrame:
    """Find filings whose duplicate records have conflicting deadline statuses, and count the records per status.

    The deadline report includes every copy, so such a filing appears as both on time and in violation, or with two violation types.
    ``is_current_statement`` flags filings whose type and period are covered by the report for ``as_of``.
    """
    current_conditions = statement_conditions([get_reporting_year(as_of)], rules)
    violation = violation_type(confirmed_at(), filing_deadline("period_date"))
    status_codes = {"on_time": ON_TIME, "unconfirmed": UNCONFIRMED, "late": LATE}
    return (
        read_source(spark, sources, "filing")
        .filter(is_not_blank("unid") & isnotnull("period_date"))
        .groupBy("unid")
        .agg(
            count("*").alias("copies"),
            *(
                count_if(violation == code).alias(name)
                for name, code in status_codes.items()
            ),
            F.min(confirmed_at()).alias("first_confirmed"),
            (
                count_if(current_conditions["type"] & current_conditions["period"]) > 0
            ).alias("is_current_statement"),
        )
        .filter(greatest(*status_codes) < col("copies"))
    )


def _load_entities(
    spark: SparkSession, sources: Sources, rules: ReserveRules
) -> DataFrame:
    entities = rules.keyed(
        get_reporting_entities(spark, sources, rules).accepted, "predpr"
    )
    return entities.withColumn("name_key", rules.name_key("full_name"))


def _load_statements(
    spark: SparkSession, sources: Sources, years: list[int], rules: ReserveRules
) -> DataFrame:
    statements = filter_reserve_statements(
        read_source(spark, sources, "filing"), years, rules
    ).accepted
    return statements.withColumn("violation_type", classify_statement_violation())


def _key_by_party_name(
    statements: DataFrame, sources: Sources, rules: ReserveRules
) -> DataFrame:
    """Join statements to their parties, replacing the statement's ``unid`` with each party's ``name_key``."""
    party_statements = join_parties(statements, sources, rules).withColumn(
        "name_key", rules.name_key("jur_person_name")
    )
    return party_statements.drop("unid", "jur_person_name")


def enterprise_compliance_scorecard(
    spark: SparkSession,
    sources: Sources,
    *,
    as_of: datetime = AS_OF,
    rules: ReserveRules = ReserveRules(),
) -> DataFrame:
    """Rank enterprises by the total severity points of their deadline report rows, worst first.

    Entity and filing counts are pre-aggregated per name and multiplied, which avoids building the report rows.
    """
    entity_counts = (
        _load_entities(spark, sources, rules)
        .groupBy("predpr", "name_key")
        .agg(count("*").alias("entities"))
    )
    grouped_by_filing = (
        _load_statements(spark, sources, [get_reporting_year(as_of)], rules)
        .distinct()
        .groupBy("unid", "violation_type")
    )
    grouped_by_name = _key_by_party_name(
        grouped_by_filing.count(), sources, rules
    ).groupBy("name_key", "violation_type")
    joined = spread_join(
        entity_counts,
        grouped_by_name.agg(F.sum("count").alias("filings")),
        ["name_key"],
        "left",
    )

    row_count = col("entities") * coalesce("filings", lit(1))
    violation = coalesce("violation_type", lit(NOT_FILED))
    scores = joined.groupBy("predpr").agg(
        F.sum(when(violation != ON_TIME, row_count).otherwise(0)).alias("qty_vio"),
        F.sum(when(violation == ON_TIME, row_count).otherwise(0)).alias("qty_nrm"),
        F.sum(row_count * severity_points(violation)).alias("severity_points"),
    )
    ranked = with_rank(scores, "severity_points", "place")
    return ranked.select(
        *scores.columns,
        (col("qty_nrm") / (col("qty_vio") + col("qty_nrm"))).alias("on_time_share"),
        try_divide("qty_vio", ranked.agg(F.sum("qty_vio")).scalar()).alias(
            "violation_share"
        ),
        "place",
    )


def _violations_with_recipients(
    entities: DataFrame, outcomes: DataFrame, finance_heads: DataFrame
) -> DataFrame:
    """Return one row per entity, violation and ``recipient``, which is blank if there is no one to notify."""
    filed_violations = spread_join(
        entities,
        outcomes.filter(col("violation_type") != ON_TIME).distinct(),
        ["name_key"],
    )

    not_filed = spread_join(
        entities, outcomes.select("name_key").distinct(), ["name_key"], "left_anti"
    )
    accounts = (
        finance_heads.filter(is_not_blank(ACCOUNT_COL))
        .select("unitpredpr", ACCOUNT_COL)
        .toDF("predpr", "recipient")
        .distinct()
    )
    not_filed = spread_join(not_filed, accounts, ["predpr"], "left", probe=entities)
    return filed_violations.unionByName(
        not_filed.withColumn("violation_type", lit(NOT_FILED))
    ).drop("name_key")


def _build_notices(violations: DataFrame) -> DataFrame:
    has_not_filed = bool_or(col("violation_type") == NOT_FILED).alias("has_not_filed")
    grouped_by_recipient = (
        violations.groupBy("recipient", "unid").agg(has_not_filed).groupBy("recipient")
    )
    counts = grouped_by_recipient.agg(
        count("*").alias("entities"), count_if("has_not_filed").alias("not_filed")
    )
    name_ordering = Ordering.fit(violations, ["recipient"], ["full_name"])
    name_lists = name_ordering.concat(
        violations, col("full_name"), LIST_SEPARATOR, distinct=True
    )
    return counts.join(
        name_lists.select("recipient", col("text").alias("entity_names")), "recipient"
    )


def violation_notices(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    rules: ReserveRules = ReserveRules(),
) -> DataFrame:
    """Build one notice per account responsible for a missing, unconfirmed or late reserve statement.

    Late or unconfirmed filings are reported to their author, and missing ones to all of the enterprise's finance heads.
    Writes ``notices`` under ``output``, along with ``unaddressed`` for violations that have no recipient.
    """
    entities = (
        _load_entities(spark, sources, rules)
        .select("unid", "full_name", "predpr", "name_key")
        .distinct()
    )
    statements = _load_statements(spark, sources, [get_reporting_year(as_of)], rules)
    outcomes = statements.select(
        "unid", "violation_type", col("initiator_ln_edit").alias("recipient")
    )
    staged_inputs = run_concurrently(
        spark,
        lambda: materialize(entities),
        lambda: materialize(_key_by_party_name(outcomes, sources, rules)),
        lambda: rules.keyed(
            stage_finance_heads(spark, sources, rules=rules), "unitpredpr"
        ),
    )
    violations = materialize(_violations_with_recipients(*staged_inputs))
    notices, _ = run_concurrently(
        spark,
        lambda: write_and_read_back(
            _build_notices(violations.filter(is_not_blank("recipient"))),
            child_location(output, "notices"),
        ),
        lambda: write_and_read_back(
            violations.filter(is_blank("recipient")).drop("recipient"),
            child_location(output, "unaddressed"),
        ),
    )
    return notices


def _noncompliance_streaks(years: list[int], compliant_years: Column) -> Column:
    """Return a struct with the lengths of the ``longest`` and ``current`` streaks of non-compliant years."""

    def update_streaks(acc: Column, year: Column) -> Column:
        current_streak = when(array_contains(compliant_years, year), 0).otherwise(
            acc["current"] + 1
        )
        return struct(
            greatest(acc["longest"], current_streak).alias("longest"),
            current_streak.alias("current"),
        )

    return aggregate(
        lit(years),
        struct(lit(0).alias("longest"), lit(0).alias("current")),
        update_streaks,
    )


def repeat_violators(
    spark: SparkSession,
    sources: Sources,
    *,
    as_of: datetime = AS_OF,
    first_year: int = FIRST_REPORTING_YEAR,
    rules: ReserveRules = ReserveRules(),
) -> DataFrame:
    """Find entities with no statement confirmed on time for two or more consecutive years."""
    years = list(range(first_year, get_reporting_year(as_of) + 1))
    on_time_statements = _load_statements(spark, sources, years, rules).filter(
        col("violation_type") == ON_TIME
    )
    party_statements = _key_by_party_name(
        on_time_statements.select("unid", "report_year"), sources, rules
    )
    compliance_by_name = party_statements.groupBy("name_key").agg(
        collect_set("report_year").alias("met_years")
    )
    entities = (
        _load_entities(spark, sources, rules)
        .select("unid", "full_name", "name_key")
        .distinct()
    )
    compliant_years = coalesce("met_years", array().cast("array<int>"))
    return (
        spread_join(entities, compliance_by_name, ["name_key"], "left")
        .withColumn("runs", _noncompliance_streaks(years, compliant_years))
        .select(
            "unid",
            "full_name",
            array_except(lit(years), compliant_years).alias("missed_years"),
            col("runs.longest").alias("longest_run"),
            col("runs.current").alias("current_run"),
        )
        .filter(col("longest_run") >= 2)
    )
