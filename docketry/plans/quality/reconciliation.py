"""Measure how the reports change when text is compared using the source databases' collation."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from docketry.defaults import AS_OF
from docketry.functions.text import fold_case
from docketry.plans.publishing.reports import (
    ReportRules,
    read_validated_sources,
    get_report_definitions,
)
from docketry.session import run_concurrently
from docketry.sources.catalog import Sources
from docketry.sources.locations import child_location
from docketry.sources.sinks import write_and_read_back


def report_collation_reconciliation(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    rules: ReportRules = ReportRules(),
) -> DataFrame:
    """Run the four reports with exact and collated text matching, and compare line counts per subject.

    Collated matching ignores case and trailing spaces. A subject is an editor, site, enterprise or signer, normalized
    the same way. Each row also has the report's overall headline metric from both runs. The four collated reports
    are written under ``output`` by name, along with the ``reconciliation``.
    """
    tables = read_validated_sources(spark, sources)
    exact_reports, collated_reports = (
        get_report_definitions(as_of, rules.comparing(collated=collated))
        for collated in (False, True)
    )

    def reconcile_report(name: str) -> DataFrame:
        report = exact_reports[name]
        results = run_concurrently(
            spark,
            lambda: report.job(spark, tables),
            lambda: collated_reports[name].job(
                spark, tables, output=child_location(output, name)
            ),
        )
        runs = dict(zip(("exact", "collated"), results))
        combined_df = reduce(
            DataFrame.union,
            (df.withColumn("run", lit(run)) for run, df in runs.items()),
        )
        return (
            combined_df.filter(report.is_line)
            .groupBy(
                lit(name).alias("report"), fold_case(report.subject).alias("subject")
            )
            .agg(*(count_if(col("run") == run).alias(f"{run}_lines") for run in runs))
            .withColumns(
                {
                    f"{run}_headline": df.agg(report.headline).scalar()
                    for run, df in runs.items()
                }
            )
        )

    comparisons = run_concurrently(
        spark, *(partial(reconcile_report, name) for name in exact_reports)
    )
    return write_and_read_back(
        reduce(DataFrame.union, comparisons), child_location(output, "reconciliation")
    )
