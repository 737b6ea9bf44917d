"""Signing productivity rolled up to every level of the organisation hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    equal_null,
    explode,
    lit,
    sequence,
)

from docketry.functions.text import is_not_blank, path_depth, path_prefix
from docketry.operators.skew import HotKeys, spread_join
from docketry.plans.approvals.visas import (
    PROJECT,
    SIGNER,
    with_report_month,
    filter_first_level,
)
from docketry.plans.organisation.structure import ACCOUNT_COL
from docketry.sources.catalog import Sources, read_source

_GROUP_KEYS = ["report_month", "path_prefix"]


def _count_distinct_projects(df: DataFrame) -> DataFrame:
    return df.groupBy(*_GROUP_KEYS).agg(count_distinct(PROJECT).alias("projects"))


def _count_projects_with_hot_accounts(
    hot_accounts: HotKeys, signer_projects: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Count distinct projects per group without fanning out a hot account's projects to each of its prefixes.

    Each prefix with hot accounts uses one of them as its ``lead``. The prefix total is the lead's project count,
    computed once per month, plus the projects signed only by the other accounts.
    """
    leads = (
        prefixes.filter(hot_accounts.is_hot)
        .groupBy("path_prefix")
        .agg(F.min(SIGNER).alias("lead"))
    )
    lead_projects = signer_projects.filter(hot_accounts.is_hot).withColumnRenamed(
        SIGNER, "lead"
    )
    lead_counts = spread_join(
        leads,
        lead_projects.groupBy("report_month", "lead").agg(
            count(PROJECT).alias("projects")
        ),
        ["lead"],
    )

    other_signers = spread_join(prefixes, leads, ["path_prefix"], "left").filter(
        ~equal_null(SIGNER, "lead")
    )
    other_projects = spread_join(
        signer_projects, other_signers, [SIGNER], probe=signer_projects
    )
    remaining_counts = _count_distinct_projects(
        spread_join(other_projects, lead_projects, lead_projects.columns, "left_anti")
    )
    return (
        remaining_counts.unionByName(lead_counts.drop("lead"))
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("projects").alias("projects"))
    )


def productivity_by_org_path(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count first-level visas, projects and signers per month and organisation path prefix.

    Each is counted once per prefix, even if the signer holds several positions under it.
    """
    structure = read_source(spark, sources, "org_structure").withColumnRenamed(
        ACCOUNT_COL, SIGNER
    )
    positions = structure.filter(is_not_blank(SIGNER) & is_not_blank("shortpath"))
    levels = positions.withColumn(
        "depth", explode(sequence(lit(1), path_depth("shortpath")))
    )
    prefixes = levels.select(
        SIGNER, path_prefix("shortpath", "depth").alias("path_prefix")
    ).distinct()
    visas = with_report_month(filter_first_level(read_source(spark, sources, "visa")))

    # A visa has one signer, so visa counts are additive across signers. Only projects need a distinct count per prefix.
    per_signer = visas.groupBy("report_month", SIGNER).agg(
        count_distinct("id").alias("visas")
    )
    prefix_signers = spread_join(per_signer, prefixes, [SIGNER])
    prefix_totals = prefix_signers.groupBy(*_GROUP_KEYS).agg(
        F.sum("visas").alias("visas"), count("*").alias("signers")
    )

    signer_projects = visas.select("report_month", SIGNER, PROJECT).distinct()
    if hot_accounts := HotKeys.find(positions, [SIGNER]):
        project_counts = _count_projects_with_hot_accounts(
            hot_accounts, signer_projects, prefixes
        )
    else:
        project_counts = _count_distinct_projects(
            spread_join(signer_projects, prefixes, [SIGNER], probe=visas)
        )
    depth = path_depth("path_prefix").alias("depth")
    return prefix_totals.join(project_counts, _GROUP_KEYS).select(
        *_GROUP_KEYS, depth, "visas", "projects", "signers"
    )
