"""Direct and inherited role assignments, and vacant roles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from docketry.functions.text import is_not_blank
from docketry.operators.graph import find_reachable_nodes
from docketry.operators.skew import spread_join
from docketry.plans.organisation.structure import (
    ACCOUNT_COL,
    POSITION,
    ROLE,
    get_active_roles,
    is_active,
    is_kind,
    is_occupied_position,
    match_listed_roles,
)
from docketry.sources.catalog import Sources, read_source
from docketry.sources.scratch import materialize


def role_holder_pairs(spark: SparkSession, sources: Sources) -> DataFrame:
    """Join active roles to the active positions that list them, including vacant ones, and count positions per role."""
    structure = read_source(spark, sources, "org_structure")
    positions = structure.filter(is_active(POSITION)).withColumnRenamed(
        "id", "position_id"
    )
    position_cols = ["position_id", ACCOUNT_COL, "unitpredpr"]
    pairs = materialize(
        match_listed_roles(
            positions.select(*position_cols, "matrixunid"), get_active_roles(structure)
        )
    )
    position_counts = pairs.groupBy("role_unid").agg(count("*").alias("role_positions"))
    return spread_join(pairs, position_counts, ["role_unid"], probe=pairs).select(
        "role_unid", *position_cols, "role_positions"
    )


def vacant_roles(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find active roles that no current employee holds, and count the vacant or inactive positions that list them."""
    structure = read_source(spark, sources, "org_structure")
    roles = get_active_roles(structure)
    positions = structure.filter(is_kind(POSITION)).select(
        "id", is_occupied_position().alias("served"), "matrixunid"
    )
    position_counts = match_listed_roles(positions, roles).groupBy(
        col("role_unid").alias("unid")
    )
    position_counts = position_counts.agg(
        count("*").alias("positions"), count_if("served").alias("served")
    )
    return (
        spread_join(roles, position_counts, ["unid"], "left")
        .fillna(0, ["positions", "served"])
        .filter(col("served") == 0)
        .select(
            col("id").alias("role_id"),
            "unitname",
            "unitpredpr",
            col("positions").alias("idle_positions"),
        )
    )


def inherited_role_holders(spark: SparkSession, sources: Sources) -> DataFrame:
    """List each account's roles, held directly through a position (1 hop) or inherited through roles at any depth."""
    structure = read_source(spark, sources, "org_structure")
    assignees = structure.filter(is_active(POSITION, ROLE)).select(
        is_kind(ROLE).alias("is_role"),
        when(is_kind(ROLE), col("unid")).otherwise(col(ACCOUNT_COL)).alias("lister"),
        "matrixunid",
    )
    assignments = materialize(
        match_listed_roles(
            assignees.filter(is_not_blank("lister")), get_active_roles(structure)
        )
    )
    direct_roles, role_edges = (
        assignments.filter(col("is_role") == is_role).drop("is_role")
        for is_role in (False, True)
    )
    effective_roles = find_reachable_nodes(direct_roles, role_edges).toDF(
        ACCOUNT_COL, "role_unid", "hops"
    )
    return effective_roles.withColumn("hops", col("hops") + 1)
