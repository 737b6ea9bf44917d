"""Trace why each source row is included in or excluded from its report, using the reports' own filter conditions."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from docketry.defaults import AS_OF
from docketry.functions.periods import month_start
from docketry.functions.text import first_match, is_not_blank
from docketry.operators.skew import spread_join
from docketry.plans.access.report import AccessRules, reported_cards, update_period
from docketry.plans.approvals.productivity import (
    ProductivityRules,
    confirmed_approvals,
    desk_positions,
)
from docketry.plans.approvals.visas import PROJECT, SIGNER, is_first_level
from docketry.plans.equipment.inventory import OWNER, InventoryRules, listing_conditions
from docketry.plans.filings.staging import (
    UNID_LENGTH,
    ReserveRules,
    entity_conditions,
    get_reporting_entities,
    get_reporting_year,
    statement_conditions,
)
from docketry.plans.publishing.reports import ReportRules, read_validated_sources
from docketry.plans.status_log.events import DOCUMENT_COL, EVENT_TIME_COL
from docketry.sources.catalog import Sources
from docketry.sources.sinks import write_and_read_back

INCLUDED = "included"

Tables = Mapping[str, DataFrame]


def _first_failed_condition(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    return first_match(
        ((~condition.eqNullSafe(True), name) for name, condition in conditions.items()),
        default,
    )


def _apply_conditions(
    df: DataFrame, conditions: Mapping[str, Column], **join_keys: Column
) -> DataFrame:
    """Select ``id``, the first ``failed`` condition and the join keys, which are null if any condition failed."""
    failed = _first_failed_condition(conditions)
    key_cols = (
        when(isnull(failed), key).alias(name) for name, key in join_keys.items()
    )
    return df.select("id", failed.alias("failed"), *key_cols)


def _assign_outcomes(checked_df: DataFrame, **conditions: Column) -> DataFrame:
    return checked_df.select(
        "id",
        coalesce("failed", _first_failed_condition(conditions, INCLUDED)).alias(
            "outcome"
        ),
    )


def _flag_distinct_keys(keys_df: DataFrame, flag_col: str) -> DataFrame:
    return keys_df.distinct().withColumn(flag_col, lit(True))


def _classify_events(
    spark: SparkSession, tables: Tables, as_of: datetime, rules: AccessRules
) -> DataFrame:
    status = col("statuscode")
    period = update_period(as_of)
    conditions = {
        "period": period.covers(EVENT_TIME_COL),
        "status": status.isin(rules.activated, rules.put_in_force),
    }
    events = _apply_conditions(
        tables["status_event"],
        conditions,
        unid=rules.key(DOCUMENT_COL),
        activates=status == rules.activated,
    )
    cards = (
        reported_cards(spark, tables, rules)
        .groupBy("unid")
        .agg(count_if("is_tracked").alias("tracked"))
    )
    cards = cards.join(
        events.filter("activates").groupBy("unid").count(), "unid", "left"
    )
    return _assign_outcomes(
        spread_join(events, cards, ["unid"], "left", probe=events),
        card=isnotnull("tracked"),
        resource_type=col("activates") | (col("tracked") > 0),
        repeat_activation=col("activates") | (col("count") > 1),
    ).distinct()


def _classify_equipment(tables: Tables, rules: InventoryRules) -> DataFrame:
    conditions = {
        "owner": rules.is_any(OWNER, rules.owner),
        **listing_conditions(rules),
    }
    return _assign_outcomes(_apply_conditions(tables["equipment"], conditions))


def _valid_unid_conditions(rules: ReserveRules) -> dict[str, Column]:
    return {"unid": is_not_blank("unid") & (length(rules.key("unid")) <= UNID_LENGTH)}


def _classify_entities(tables: Tables, rules: ReserveRules) -> DataFrame:
    return _assign_outcomes(
        _apply_conditions(
            tables["legal_entity"],
            entity_conditions(rules) | _valid_unid_conditions(rules),
        )
    )


def _classify_filings(
    spark: SparkSession, tables: Tables, as_of: datetime, rules: ReserveRules
) -> DataFrame:
    conditions = _valid_unid_conditions(rules) | statement_conditions(
        [get_reporting_year(as_of)], rules
    )
    filings = _apply_conditions(tables["filing"], conditions, unid=rules.key("unid"))
    entity_names = get_reporting_entities(spark, tables, rules).accepted.select(
        rules.name_key("full_name").alias("name")
    )
    parties = tables["filing_party"].select(
        rules.key("parentdocunid"), rules.name_key("jur_person_name")
    )
    parties = parties.toDF("unid", "name")
    flagged_parties = spread_join(
        parties,
        _flag_distinct_keys(entity_names, "is_entity"),
        ["name"],
        "left",
        probe=parties,
    )
    entity_counts = flagged_parties.groupBy("unid").agg(
        count("is_entity").alias("entities")
    )
    joined_df = spread_join(filings, entity_counts, ["unid"], "left", probe=filings)
    return _assign_outcomes(
        joined_df, party=isnotnull("entities"), entity=col("entities") > 0
    )


def _classify_visas(
    spark: SparkSession, tables: Tables, as_of: datetime, rules: ProductivityRules
) -> DataFrame:
    visas = _apply_conditions(
        tables["visa"],
        {"level": is_first_level()},
        signer=rules.key(SIGNER),
        unid=rules.key(PROJECT),
    )
    desk_signers = _flag_distinct_keys(
        desk_positions(spark, tables, rules).select(col(SIGNER).alias("signer")),
        "at_desk",
    )
    approvals = confirmed_approvals(spark, tables, [month_start(as_of, -1)], rules)
    approval_keys = _flag_distinct_keys(
        rules.keyed(approvals.select("unid"), "unid"), "is_counted"
    )
    flagged_visas = spread_join(visas, desk_signers, ["signer"], "left", probe=visas)
    joined_df = spread_join(flagged_visas, approval_keys, ["unid"], "left", probe=visas)
    return _assign_outcomes(
        joined_df, desk=col("at_desk"), approval=col("is_counted")
    ).distinct()


def report_exclusion_trace(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    rules: ReportRules = ReportRules(),
) -> DataFrame:
    """Return the report exclusion reason, if any, for every event, equipment version, entity, filing and visa.

    ``outcome`` names the first condition that the id fails, or is ``included`` if it contributes to a report line.
    """
    tables = read_validated_sources(spark, sources)
    traces = {
        "status_event": _classify_events(
            spark, tables, as_of, rules.access_update_report
        ),
        "equipment": _classify_equipment(tables, rules.equipment_inventory_report),
        "legal_entity": _classify_entities(tables, rules.reserve_deadline_report),
        "filing": _classify_filings(
            spark, tables, as_of, rules.reserve_deadline_report
        ),
        "visa": _classify_visas(
            spark, tables, as_of, rules.specialist_productivity_report
        ),
    }
    tagged_traces = (
        trace.select(lit(name).alias("source_table"), "*")
        for name, trace in traces.items()
    )
    return write_and_read_back(reduce(DataFrame.union, tagged_traces), output)
