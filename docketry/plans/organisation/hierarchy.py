"""Unit hierarchy roll-ups and consistency checks between paths and parent links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from docketry.functions.text import (
    first_match,
    is_blank,
    is_not_blank,
    path_depth,
    path_prefix,
)
from docketry.operators.skew import spread_join
from docketry.operators.subtrees import Subtrees
from docketry.plans.organisation.structure import POSITION, UNIT, is_active, is_kind
from docketry.sources.catalog import Sources, read_source


def org_subtree_headcount(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute the size, height and distinct headcount of each unit's subtree, and flag units in a cycle.

    Duplicate rows may give a unit several parents. Each descendant is counted once, even if several paths reach it.
    """
    structure = read_source(spark, sources, "org_structure")
    units = structure.filter(is_kind(UNIT) & is_not_blank("unid")).select(
        "parentdocunid", "unid"
    )
    unit_ids = units.select("unid").distinct()
    edges = spread_join(
        units,
        unit_ids.toDF("parentdocunid"),
        ["parentdocunid"],
        "left_semi",
        probe=units,
    )
    subtrees = Subtrees.of(unit_ids, edges)
    positions = structure.filter(is_active(POSITION) & is_not_blank("stfuid")).select(
        "parentdocunid", "stfuid"
    )
    metrics = (
        subtrees.shapes()
        .join(subtrees.distinct_counts(positions), "node", "left")
        .fillna(0, "distinct_values")
    )
    return metrics.select(
        "node", "others", "height", "distinct_values", "in_cycle"
    ).toDF("unid", "subunits", "height", "headcount", "in_cycle")


def org_path_audit(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find structure rows whose path is not their parent unit's path plus one segment.

    Productivity metrics filter and group people by path, so these rows are attributed to the wrong unit.
    If the parent has duplicate rows, any of their paths may match; ``parent_path`` is the first in code-point order.
    """
    structure = read_source(spark, sources, "org_structure")
    parents = (
        structure.filter(is_kind(UNIT))
        .select("unid", "shortpath")
        .toDF("parentdocunid", "parent_path")
        .distinct()
    )
    implied_path = path_prefix("shortpath", path_depth("shortpath") - 1).alias(
        "parent_path"
    )
    children = structure.filter(is_not_blank("parentdocunid")).select(
        "id", "parentdocunid", "shortpath", implied_path
    )
    unmatched = spread_join(
        children, parents, parents.columns, "left_anti", probe=children
    ).drop("parent_path")

    parent_paths = parents.groupBy("parentdocunid").agg(
        F.min("parent_path").alias("parent_path"), count("*").alias("paths")
    )
    problem = first_match(
        [(isnull("paths"), "unknown_parent"), (is_blank("shortpath"), "no_path")],
        "other_path",
    )
    with_parent_path = spread_join(unmatched, parent_paths, ["parentdocunid"], "left")
    return with_parent_path.select(
        "id", problem.alias("problem"), "shortpath", "parent_path"
    )
