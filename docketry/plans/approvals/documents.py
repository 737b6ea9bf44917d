"""Text processing for approvals: signer lists and citations in visa comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from docketry.functions.text import LIST_SEPARATOR, is_not_blank, with_detail
from docketry.operators.containment import contains_join
from docketry.operators.ordering import Ordering
from docketry.operators.skew import spread_join
from docketry.plans.approvals.visas import PROJECT
from docketry.sources.catalog import Sources, read_source


def approval_signer_lists(spark: SparkSession, sources: Sources) -> DataFrame:
    """Build each approval's signer list: ``name (level)`` for each visa, ordered by level and signing time."""
    approvals = read_source(spark, sources, "approval").select(
        "id", col("unid").alias(PROJECT)
    )
    order_cols = ["currentlevel", "created", "id"]
    visas = read_source(spark, sources, "visa").select(
        PROJECT, *order_cols, "author_fio"
    )
    ordering = Ordering.fit(visas, [PROJECT], order_cols)
    if ordering.is_cut is not None:
        # A blank or orphaned project id can produce a huge list that is never used. Only the groups split
        # for skew need checking, and their number is capped, so the lookup is safe to broadcast.
        valid_projects = (
            approvals.filter(ordering.is_cut)
            .select(PROJECT, lit(True).alias("is_real"))
            .distinct()
        )
        visas = visas.join(broadcast(valid_projects), PROJECT, "left").filter(
            col("is_real") | ~ordering.is_cut
        )
    signer_label = with_detail("author_fio", col("currentlevel").cast("string"))
    signer_lists = ordering.concat(visas, signer_label, LIST_SEPARATOR, distinct=True)
    return spread_join(
        approvals, signer_lists, [PROJECT], "left", probe=approvals
    ).select(
        col("id").alias("approval_id"),
        coalesce("members", lit(0)).alias("visas"),
        col("text").alias("signers"),
    )


def cited_approvals(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find registration numbers that occur as substrings of visa comments, with the approval count for each.

    Overlapping and nested matches are all included.
    """
    registered_approvals = read_source(spark, sources, "approval").filter(
        is_not_blank("registration_number")
    )
    comments = read_source(spark, sources, "visa").select(
        col("id").alias("visa_id"), "comment_text"
    )
    citations = contains_join(
        comments, "comment_text", registered_approvals, "registration_number"
    )
    approval_counts = registered_approvals.groupBy("registration_number").agg(
        count("*").alias("approvals")
    )
    return spread_join(citations, approval_counts, ["registration_number"])
