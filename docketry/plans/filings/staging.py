"""Staging tables for the deadline report: legal entities, their filings, and finance heads."""

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, replace, to_date, year

from docketry.defaults import AS_OF
from docketry.functions.deadlines import confirmed_at, violation_type, yearly_deadline
from docketry.functions.links import document_url
from docketry.functions.periods import timestamp_ntz_literal
from docketry.functions.text import (
    LIST_SEPARATOR,
    PATH_SEPARATOR,
    escape_markup,
    fold_case,
    is_not_blank,
    concat_with_space,
    with_detail,
)
from docketry.operators.ordering import Ordering
from docketry.operators.skew import spread_join
from docketry.operators.validation import ValidationResult, conform_to_schema
from docketry.plans.organisation.structure import (
    ACCOUNT_COL,
    get_active_roles,
    is_occupied_position,
    match_listed_roles,
)
from docketry.rules import TextRules
from docketry.session import run_concurrently
from docketry.sources.catalog import Sources, read_source
from docketry.sources.locations import child_location
from docketry.sources.sinks import write_and_read_back

log = logging.getLogger(__name__)

UNID_LENGTH = 32
ENTITY_SCHEMA = f"""
    unid varchar({UNID_LENGTH}), link_ln string, predpr string, forma string, name_jur string, full_name string"""
STATEMENT_SCHEMA = f"""
    report_year int, unid varchar({UNID_LENGTH}), link_ln string, account_number string, registration_number string,
    statconfirmdate timestamp_ntz, initiator_ln_edit string, initiator_fio string"""
HEAD_SCHEMA = (
    "acl_staffln string, personfio string, shortpath string, unitpredpr string"
)


@dataclass(frozen=True)
class ReserveRules(TextRules):
    """Rules defining which entities must file, the required filing type, and who is responsible for a missing filing.

    With ``collate_names``, filing parties are matched to entities ignoring case and trailing spaces, even if all
    other text comparisons are exact.
    """

    # Register codes that determine which entities must file.
    countries: Sequence[str] = ("Россия",)
    categories: Sequence[str] = ("NA",)
    exempt_forms: Sequence[str] = ("Иностранное ЮЛ", "Филиал")
    exempt_flag: str = "2"
    exempt_position: str = "0"
    exempt_status: str = "80"

    filing_type: str = (
        "Справка-расчет резерва по оплате отпусков для целей бухгалтерского учета"
    )
    head_role: str = "Начальник финансово-экономического подразделения"
    no_data_label: str = "Нет данных"
    collate_names: bool = False

    def name_key(self, name: str) -> Column:
        """Return the join key used to match names."""
        return fold_case(name) if self.collate_names else self.key(name)


def entity_name() -> Column:
    """Build the entity name expected in filings: the legal form and name, separated by a space."""
    return concat_with_space("forma", "name_jur")


def get_reporting_year(as_of: datetime) -> int:
    """Return the reporting year for a run on ``as_of``: the previous calendar year."""
    return as_of.year - 1


def entity_conditions(rules: ReserveRules) -> dict[str, Column]:
    """Return the predicates for entities that must file, keyed by register column. Nulls fail every predicate."""
    return {
        "act": rules.is_any("act", "1"),
        "flagcategory": ~rules.is_any("flagcategory", rules.exempt_flag),
        "positionstr": ~rules.is_any("positionstr", rules.exempt_position),
        "status": ~rules.is_any("status", rules.exempt_status),
        "country": rules.is_any("country", *rules.countries),
        "codcategory": rules.is_any("codcategory", *rules.categories),
        "forma": is_not_blank("forma") & ~rules.is_any("forma", *rules.exempt_forms),
    }


def get_reporting_entities(
    spark: SparkSession, sources: Sources, rules: ReserveRules
) -> ValidationResult:
    """Select, validate and deduplicate the entities that must file."""
    entities = read_source(spark, sources, "legal_entity")
    required_filers = entities.filter(
        reduce(operator.and_, entity_conditions(rules).values(), is_not_blank("unid"))
    )
    projected = required_filers.select(
        "unid", document_url(), "predpr", "forma", "name_jur", entity_name()
    )
    accepted, rejected = conform_to_schema(projected, ENTITY_SCHEMA, rules.key)
    return ValidationResult(rules.distinct(accepted), rejected)


def statement_conditions(
    years: Sequence[int], rules: ReserveRules
) -> dict[str, Column]:
    """Return the predicates for reserve statements with a period date of 31 December in one of ``years``."""
    period = col("period_date")
    year_end_filters = (
        (period >= timestamp_ntz_literal(datetime(y, 12, 31)))
        & (period < timestamp_ntz_literal(datetime(y + 1, 1, 1)))
        for y in years
    )
    return {
        "type": rules.is_any("type_project", rules.filing_type),
        "period": reduce(operator.or_, year_end_filters),
    }


def filter_reserve_statements(
    filings: DataFrame, years: Sequence[int], rules: ReserveRules
) -> ValidationResult:
    """Select and validate the reserve statements for ``years``. Also supports streaming DataFrames."""
    is_statement = reduce(
        operator.and_, statement_conditions(years, rules).values(), is_not_blank("unid")
    )
    statements = filings.filter(is_statement).select(
        year(to_date("period_date")),
        "unid",
        document_url(),
        "account_number",
        "registration_number",
        confirmed_at(),
        "initiator_ln_edit",
        with_detail("initiator_fio", "initiator_path"),
    )
    return conform_to_schema(statements, STATEMENT_SCHEMA, rules.key)


def classify_statement_violation() -> Column:
    """Return the deadline violation type for a row from ``filter_reserve_statements``."""
    return violation_type(col("statconfirmdate"), yearly_deadline("report_year"))


def join_parties(
    statements: DataFrame, sources: Sources, rules: ReserveRules
) -> DataFrame:
    """Inner-join statements to their filing parties, returning one row per distinct statement and party name.

    Both sides are deduplicated first so that duplicates cannot cause join fan-out. Deduplication uses all
    statement columns, so a narrower projection collapses more rows.
    """
    parties = read_source(statements.sparkSession, sources, "filing_party")
    parties = parties.select(
        rules.key("parentdocunid").alias("filing_key"), "jur_person_name"
    )
    keyed = rules.distinct(statements).withColumn("filing_key", rules.key("unid"))
    # Most parties belong to other years and filing types, so filter them out before deduplicating.
    matched_parties = spread_join(
        parties,
        keyed.select("filing_key").distinct(),
        ["filing_key"],
        "left_semi",
        probe=parties,
    )
    joined = spread_join(rules.distinct(matched_parties), keyed, ["filing_key"])
    return joined.select(*statements.columns, "jur_person_name")


def get_reserve_filings(
    spark: SparkSession, sources: Sources, years: Sequence[int], rules: ReserveRules
) -> ValidationResult:
    """Return the reserve statements for ``years``, joined to their parties."""
    statements, rejected = filter_reserve_statements(
        read_source(spark, sources, "filing"), years, rules
    )
    return ValidationResult(join_parties(statements, sources, rules), rejected)


def write_staging_tables(
    name: str, result: ValidationResult, output: str | None
) -> DataFrame:
    """Write accepted rows to ``name`` and rejected rows to ``name_rejected``, and warn if any were rejected."""
    accepted, rejected_count = run_concurrently(
        result.accepted.sparkSession,
        lambda: write_and_read_back(result.accepted, child_location(output, name)),
        lambda: write_and_read_back(
            result.rejected, child_location(output, f"{name}_rejected")
        ).count(),
    )
    if rejected_count:
        log.warning(
            "%s: %d rows were quarantined because their unid is too long",
            name,
            rejected_count,
        )
    return accepted


def stage_reporting_entities(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    rules: ReserveRules = ReserveRules(),
) -> DataFrame:
    """Stage the legal entities that must file. Duplicates with different links are kept as separate rows."""
    return write_staging_tables(
        "reporting_entities", get_reporting_entities(spark, sources, rules), output
    )


def stage_reserve_filings(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    rules: ReserveRules = ReserveRules(),
) -> DataFrame:
    """Stage the previous year's reserve statements with their party names."""
    accepted, rejected = get_reserve_filings(
        spark, sources, [get_reporting_year(as_of)], rules
    )
    return write_staging_tables(
        "reserve_filings",
        ValidationResult(accepted.drop("report_year"), rejected),
        output,
    )


def stage_finance_heads(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    rules: ReserveRules = ReserveRules(),
) -> DataFrame:
    """Stage current employees whose position lists a finance-head role, with backslash-separated paths."""
    structure = rules.keyed(
        read_source(spark, sources, "org_structure"),
        "active",
        "typeunit",
        "unid",
        "matrixunid",
    )
    roles = get_active_roles(structure).filter(
        rules.is_any("unitname", rules.head_role)
    )
    path = replace("shortpath", lit(PATH_SEPARATOR), lit("\\")).alias("shortpath")
    employees = structure.filter(is_occupied_position()).select(
        ACCOUNT_COL, "personfio", path, "unitpredpr", "matrixunid"
    )
    heads = conform_to_schema(
        rules.distinct(match_listed_roles(employees, roles).drop("role_unid")),
        HEAD_SCHEMA,
    )
    return write_and_read_back(heads.accepted, child_location(output, "finance_heads"))


def aggregate_responsible_heads(heads: DataFrame, rules: ReserveRules) -> DataFrame:
    """Count and list the staged finance heads per enterprise key. Heads without a path are counted but not listed."""
    sort_cols = ["personfio", "shortpath"]
    collation_keys = {
        f"{name}_key": rules.key(name) for name in sort_cols if rules.collated
    }
    heads = rules.keyed(
        heads.filter(isnotnull("unitpredpr")), "unitpredpr"
    ).withColumns(collation_keys)
    entry = escape_markup(with_detail("personfio", "shortpath"))
    head_lists = Ordering.fit(
        heads, ["unitpredpr"], [*collation_keys, *sort_cols]
    ).concat(heads, entry, LIST_SEPARATOR)
    return head_lists.toDF("unitpredpr", "heads", "responsible")


def enterprise_responsible_lists(
    spark: SparkSession, sources: Sources, *, rules: ReserveRules = ReserveRules()
) -> DataFrame:
    """Return a sorted, markup-escaped list of the people responsible for missing filings at each enterprise."""
    return aggregate_responsible_heads(
        stage_finance_heads(spark, sources, rules=rules), rules
    )
