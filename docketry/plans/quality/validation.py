"""Quarantine source rows whose ids, links or dates are invalid for reporting."""

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit

from docketry.functions.deadlines import confirmed_at
from docketry.functions.links import LINK_COLUMNS
from docketry.functions.text import is_blank
from docketry.operators.validation import check_rules
from docketry.session import run_concurrently
from docketry.sources.catalog import Sources, resolve_source, read_source
from docketry.sources.locations import child_location
from docketry.sources.scratch import new_scratch_folder
from docketry.sources.sinks import write_and_read_back

UNID_LENGTH = 32


def get_source_checks() -> dict[str, dict[str, Column]]:
    """Return the validation checks for each document source. Each condition is true for invalid rows."""
    link_checks = {"broken_link": reduce(operator.or_, map(is_blank, LINK_COLUMNS))}
    document_checks = {
        "blank_unid": is_blank("unid"),
        "long_unid": length("unid") > UNID_LENGTH,
        **link_checks,
    }
    confirmable_checks = {
        **document_checks,
        "confirmed_before_created": confirmed_at() < col("created"),
    }
    return {
        "resource_card": document_checks,
        "legal_entity": document_checks,
        "filing": confirmable_checks,
        "org_structure": document_checks,
        "approval": confirmable_checks,
        "equipment": link_checks,
    }


def source_validation_quarantine(
    spark: SparkSession, sources: Sources, *, output: str | None = None
) -> DataFrame:
    """Split each document source into accepted and quarantined rows, and return one row per rule violation.

    Rows are written unchanged to ``output/accepted`` and ``output/quarantine``, in the source layout that the
    jobs expect. Nothing is written unless all sources have their declared columns.
    """
    results = {
        name: check_rules(read_source(spark, sources, name), rules)
        for name, rules in get_source_checks().items()
    }
    output_dir = output or new_scratch_folder(spark)

    def write_results(name: str) -> DataFrame:
        write_and_read_back(
            results[name].accepted,
            resolve_source(child_location(output_dir, "accepted"), name),
        )
        rejected_df = write_and_read_back(
            results[name].rejected,
            resolve_source(child_location(output_dir, "quarantine"), name),
        )
        return rejected_df.select(
            lit(name).alias("source_table"),
            "id",
            explode("broken_rules").alias("rule_name"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(write_results, name) for name in results)),
    )
