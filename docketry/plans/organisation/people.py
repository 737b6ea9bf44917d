"""Multi-position accounts, staff identity resolution and monthly activity per person."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    isnotnull,
    lit,
    rtrim,
    sort_array,
    struct,
    upper,
)

from docketry.functions.periods import truncate_to_month
from docketry.functions.text import is_not_blank
from docketry.operators.graph import connected_components
from docketry.operators.ordering import Ordering
from docketry.operators.skew import spread_join
from docketry.plans.approvals.visas import SIGNER, filter_first_level
from docketry.plans.organisation.structure import ACCOUNT_COL, POSITION, is_kind
from docketry.plans.status_log.events import ACTIVATED, EDITOR_COL, EVENT_TIME_COL
from docketry.sources.catalog import Sources, read_source


def multi_position_accounts(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find accounts with multiple structure rows and count the extra visa rows caused by join fan-out.

    Joining visas to the structure repeats each visa once for each of its signer's rows.
    """
    structure = read_source(spark, sources, "org_structure").filter(
        is_not_blank(ACCOUNT_COL)
    )
    path_counts = structure.groupBy(ACCOUNT_COL, "shortpath").agg(
        count("*").alias("structure_rows"),
        count_if(col("active") == "1").alias("active_rows"),
    )
    # Sort a skewed account's paths in slices, so that the final task only has to concatenate them.
    totals = [F.sum(name).alias(name) for name in ("structure_rows", "active_rows")]
    sliced = path_counts.withColumn(
        "slice", Ordering.fit(structure, [ACCOUNT_COL], ["shortpath"]).slice_no
    )
    slices = sliced.groupBy(ACCOUNT_COL, "slice").agg(
        *totals, sort_array(collect_list("shortpath")).alias("paths")
    )
    paths = flatten(sort_array(collect_list(struct("slice", "paths")))["paths"])
    accounts = slices.groupBy(ACCOUNT_COL).agg(*totals, paths.alias("paths"))
    visas = filter_first_level(read_source(spark, sources, "visa"))
    visa_counts = visas.groupBy(col(SIGNER).alias(ACCOUNT_COL)).agg(
        count("*").alias("visa_rows")
    )
    return (
        accounts.filter(col("structure_rows") > 1)
        .join(visa_counts, ACCOUNT_COL, "left")
        .fillna(0, "visa_rows")
        .withColumn("surplus_rows", col("visa_rows") * (col("structure_rows") - 1))
    )


def staff_identity_clusters(spark: SparkSession, sources: Sources) -> DataFrame:
    """Cluster accounts that share a staff number, directly or transitively, into one person.

    ``person_key`` is the smallest account in the cluster. Names are ignored, so people are never merged by name.
    """
    positions = read_source(spark, sources, "org_structure").filter(
        is_kind(POSITION) & is_not_blank(ACCOUNT_COL)
    )
    staff_accounts = positions.filter(is_not_blank("stfuid")).select(
        "stfuid", ACCOUNT_COL
    )
    # Linking each account to its staff number's first account yields the same components as linking all pairs.
    first_accounts = staff_accounts.groupBy("stfuid").agg(
        F.min(ACCOUNT_COL).alias("first_account")
    )
    edges = spread_join(
        staff_accounts, first_accounts, ["stfuid"], probe=staff_accounts
    ).select(ACCOUNT_COL, "first_account")
    roots = connected_components(edges).toDF(ACCOUNT_COL, "root")

    # Count each staff number only on its first account to avoid double counting in the per-person sum.
    indicators = positions.select(ACCOUNT_COL, lit(0).alias("numbers")).union(
        first_accounts.select("first_account", lit(1))
    )
    accounts = (
        indicators.groupBy(ACCOUNT_COL)
        .agg(F.sum("numbers").alias("numbers"))
        .join(roots, ACCOUNT_COL, "left")
    )
    accounts = accounts.select(
        ACCOUNT_COL, coalesce("root", ACCOUNT_COL).alias("person_key"), "numbers"
    )
    clusters = accounts.groupBy("person_key").agg(
        count("*").alias("accounts"), F.sum("numbers").alias("staff_numbers")
    )
    return spread_join(
        accounts.drop("numbers"),
        clusters,
        ["person_key"],
        probe=roots.toDF(ACCOUNT_COL, "person_key"),
    )


def person_monthly_activity(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count each person's activations, visas and filings per month.

    The name is the only identifier common to all sources, so people are keyed by upper-cased, right-trimmed name.
    """
    events = read_source(spark, sources, "status_event")
    dfs_by_kind = {
        "activations": events.filter(col("statuscode") == ACTIVATED).select(
            "id", EDITOR_COL, EVENT_TIME_COL
        ),
        "visas": read_source(spark, sources, "visa").select(
            "id", "author_fio", "created"
        ),
        "filings": read_source(spark, sources, "filing").select(
            "id", "initiator_fio", "created"
        ),
    }
    tagged_dfs = (
        df.toDF("id", "name", "time").withColumn("kind", lit(kind))
        for kind, df in dfs_by_kind.items()
    )
    actions = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .filter(is_not_blank("name") & isnotnull("time"))
        .select(
            "kind",
            "id",
            upper(rtrim("name")).alias("person"),
            truncate_to_month("time").alias("report_month"),
        )
        .distinct()
    )
    return actions.groupBy("person", "report_month").agg(
        *(count_if(col("kind") == k).alias(k) for k in dfs_by_kind)
    )
