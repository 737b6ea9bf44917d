"""The deadline report: per legal entity, whether its reserve statement was filed and confirmed on time."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    make_ym_interval,
    when,
)

from docketry.defaults import AS_OF, FIRST_REPORTING_YEAR, LATE_DAYS
from docketry.functions.deadlines import (
    LATE,
    NOT_FILED,
    ON_TIME,
    UNCONFIRMED,
    reporting_day,
    severity,
    year_label,
    yearly_deadline,
)
from docketry.functions.links import anchor
from docketry.functions.periods import (
    format_dotted_date,
    timestamp_ntz_literal,
    parse_date_parameter,
)
from docketry.operators.numbering import number_rows
from docketry.operators.placeholders import values_to_dataframe, with_group_placeholders
from docketry.operators.skew import spread_join
from docketry.plans.filings.staging import (
    ReserveRules,
    get_reporting_entities,
    get_reporting_year,
    get_reserve_filings,
    aggregate_responsible_heads,
    stage_finance_heads,
    classify_statement_violation,
    write_staging_tables,
)
from docketry.session import run_concurrently
from docketry.sources.catalog import Sources
from docketry.sources.csv_files import read_csv, write_csv
from docketry.sources.period_table import PeriodTable
from docketry.sources.scratch import new_scratch_folder
from docketry.sources.sinks import write_and_read_back


def _join_entities_to_filings(
    entities: DataFrame, filings: DataFrame, years: Sequence[int], rules: ReserveRules
) -> DataFrame:
    """Join entities to filings by name, adding a ``NOT_FILED`` row for each entity and year with no match.

    The outer join is built from an inner join and an anti join, because a skewed name key can be split in an
    inner join but not on the nullable side of an outer join.
    """
    entities = entities.select(
        "full_name",
        "unid",
        "link_ln",
        "predpr",
        rules.name_key("full_name").alias("name_key"),
    )
    filings = filings.withColumnsRenamed(
        {"unid": "filing_unid", "link_ln": "filing_link"}
    ).withColumns(
        {
            "violation_type": classify_statement_violation(),
            "name_key": rules.name_key("jur_person_name"),
        }
    )
    filed = spread_join(filings, entities, ["name_key"], probe=filings)
    expected_filings = entities.withColumns(
        {"report_year": explode(lit(list(years))), "violation_type": lit(NOT_FILED)}
    )
    join_keys = ["name_key", "report_year"]
    not_filed = spread_join(
        expected_filings, filings.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return filed.unionByName(not_filed, allowMissingColumns=True).drop("name_key")


def _with_line_numbers(report_rows: DataFrame, rules: ReserveRules) -> DataFrame:
    """Add row numbers within each report year, along with that year's totals."""
    # Break ties on the name using all other columns, so numbering is deterministic regardless of input order.
    leading_cols = ["report_year", "full_name", "unid", "link_ln", "predpr"]
    sort_cols = [
        "report_year",
        rules.key("full_name"),
        *leading_cols[1:],
        *report_rows.drop(*leading_cols).columns,
    ]
    report_rows = number_rows(report_rows, sort_cols, "serial")
    totals = report_rows.groupBy("report_year").agg(
        count_if(col("violation_type") != ON_TIME).alias("qty_vio"),
        count_if(col("violation_type") == ON_TIME).alias("qty_nrm"),
        F.min("serial").alias("first_serial"),
    )
    # Safe to broadcast: the totals have only one row per report year.
    with_totals = report_rows.join(broadcast(totals), "report_year")
    return with_totals.withColumn("row_no", col("serial") - col("first_serial") + 1)


def _with_responsible_parties(
    report_rows: DataFrame, finance_head_lists: DataFrame, rules: ReserveRules
) -> DataFrame:
    """Add ``responsible``. Finance head lists can be long, so they are joined after the sort, only to ``NOT_FILED`` rows."""
    is_not_filed = col("violation_type") == NOT_FILED
    not_filed = report_rows.filter(is_not_filed).withColumn(
        "unitpredpr", rules.key("predpr")
    )
    not_filed = spread_join(
        not_filed,
        finance_head_lists.drop("heads"),
        ["unitpredpr"],
        "left",
        probe=not_filed,
    )
    filed = report_rows.filter(~is_not_filed).withColumn(
        "responsible", col("initiator_fio")
    )
    return filed.unionByName(not_filed.drop("unitpredpr"))


def _format_report(
    report_rows: DataFrame, as_of: datetime, rules: ReserveRules
) -> DataFrame:
    deadline = yearly_deadline("report_year")
    no_data = lit(rules.no_data_label)
    header_cols = {
        "qty_vio": col("qty_vio"),
        "qty_nrm": col("qty_nrm"),
        "cur_day": timestamp_ntz_literal(as_of)
        + make_ym_interval(col("report_year") - get_reporting_year(as_of)),
        "vio_day": date_add(deadline, 1),
        "nrm_prd": year_label("report_year"),
    }
    detail_cols = {
        "row_no": col("row_no"),
        "name_jur": anchor("link_ln", "full_name"),
        "predpr": col("predpr"),
        "responsible": col("responsible"),
        "account_number": col("account_number"),
        "registration_number": coalesce(
            anchor("filing_link", "registration_number"), no_data
        ),
        "jur_person_name": coalesce("jur_person_name", no_data),
        "period_date": format_dotted_date(reporting_day("report_year")),
        "norm_date": format_dotted_date(deadline),
        "statconfirmdate": coalesce(format_dotted_date("statconfirmdate"), no_data),
        "violation_type": col("violation_type"),
        "severity": severity(col("violation_type")),
    }
    return report_rows.select(
        "report_year",
        *(expr.alias(name) for name, expr in header_cols.items()),
        *(
            when(isnotnull("row_no"), expr).alias(name)
            for name, expr in detail_cols.items()
        ),
    )


def build_deadline_reports(
    spark: SparkSession,
    sources: Sources,
    years: Sequence[int],
    as_of: datetime,
    rules: ReserveRules,
    staging: str | None = None,
) -> DataFrame:
    """Build reports for multiple years, keyed by ``report_year``, from a single read of the sources.

    Each report is dated as if run in the following year, on the same day and time as ``as_of``.
    """

    def build_numbered_rows() -> DataFrame:
        entities, filings = run_concurrently(
            spark,
            lambda: write_staging_tables(
                "reporting_entities",
                get_reporting_entities(spark, sources, rules),
                staging,
            ),
            lambda: write_staging_tables(
                "reserve_filings",
                get_reserve_filings(spark, sources, years, rules),
                staging,
            ),
        )
        return _with_line_numbers(
            _join_entities_to_filings(entities, filings, years, rules), rules
        )

    def build_finance_head_lists() -> DataFrame:
        return aggregate_responsible_heads(
            stage_finance_heads(spark, sources, output=staging, rules=rules), rules
        )

    report_rows, finance_head_lists = run_concurrently(
        spark, build_numbered_rows, build_finance_head_lists
    )
    # A year with no entities still gets a header row.
    all_years = values_to_dataframe(spark, "report_year", years)
    zero_totals = {"qty_vio": 0, "qty_nrm": 0}
    reports = with_group_placeholders(
        _with_responsible_parties(report_rows, finance_head_lists, rules),
        all_years,
        zero_totals,
        witness=report_rows,
    )
    return _format_report(reports, as_of, rules)


def parse_reporting_year(spark: SparkSession, date_str: str) -> int:
    """Parse the year from a ``dd.mm.yyyy`` date, which must be a 31 December whose deadline is a representable date."""
    parsed = parse_date_parameter(spark, date_str)
    if (parsed.month, parsed.day) != (12, 31) or parsed.year == datetime.max.year:
        raise ValueError(f"{date_str!r} is not the end of a reporting year")
    return parsed.year


def reserve_deadline_report(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    staging: str | None = None,
    as_of: datetime = AS_OF,
    reporting_day: str | None = None,
    rules: ReserveRules = ReserveRules(),
) -> DataFrame:
    """Report whether each entity's prior-year reserve statement was confirmed by 25 January, and who is responsible.

    An entity has one row per matching filing, so the header totals count rows rather than entities.
    The responsible party is the filing's author, or the enterprise's finance heads if the filing is missing.
    If ``staging`` is set, the staging tables and their rejected rows are written there. Pass ``reporting_day``
    as 31.12.yyyy to report on a different year.
    """
    year = (
        get_reporting_year(as_of)
        if reporting_day is None
        else parse_reporting_year(spark, reporting_day)
    )
    report = build_deadline_reports(spark, sources, [year], as_of, rules, staging)
    return write_and_read_back(
        report.drop("report_year").withColumn("cur_day", timestamp_ntz_literal(as_of)),
        output,
    )


def reserve_deadline_report_collated(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    staging: str | None = None,
    as_of: datetime = AS_OF,
    rules: ReserveRules = ReserveRules(),
) -> DataFrame:
    """Build the deadline report using the source databases' collation, which ignores case and trailing spaces.

    Staged rows that are equal under this collation are deduplicated, keeping the original spelling that sorts first.
    """
    collated_rules = replace(rules, collated=True)
    return reserve_deadline_report(
        spark,
        sources,
        output=output,
        staging=staging,
        as_of=as_of,
        rules=collated_rules,
    )


def deadline_report_csv_export(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    rules: ReserveRules = ReserveRules(),
) -> DataFrame:
    """Export the deadline report as CSV files for the reporting tool, and return the data read back from them."""
    report = build_deadline_reports(
        spark, sources, [get_reporting_year(as_of)], as_of, rules
    ).drop("report_year")
    folder = output or new_scratch_folder(spark)
    write_csv(report, folder)
    return read_csv(spark, folder, report.schema)


def reserve_deadline_backfill(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    first_year: int = FIRST_REPORTING_YEAR,
    revision: int = 1,
    late_days: int = LATE_DAYS,
    rules: ReserveRules = ReserveRules(),
) -> DataFrame:
    """Backfill the deadline report from ``first_year`` onward, and count each year's rows by outcome.

    A stored year is rebuilt until ``late_days`` after year end, and after that only for a higher ``revision``.
    ``unassigned`` counts violations with no responsible party.
    """
    table = PeriodTable(
        spark, output or new_scratch_folder(spark), "report_year", "int"
    )
    years = range(first_year, get_reporting_year(as_of) + 1)
    table.rebuild(
        years,
        revision,
        as_of,
        late_days,
        lambda pending_years: build_deadline_reports(
            spark, sources, pending_years, as_of, rules
        ),
    )

    violation = col("violation_type")
    count_conditions = {
        "not_filed": violation == NOT_FILED,
        "unconfirmed": violation == UNCONFIRMED,
        "late": violation == LATE,
        "on_time": violation == ON_TIME,
        "unassigned": (violation != ON_TIME) & isnull("responsible"),
    }
    return (
        table.read(years)
        .groupBy("report_year")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
