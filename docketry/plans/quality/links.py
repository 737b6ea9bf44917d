"""Referential integrity checks between the source tables."""

from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit

from docketry.plans.filings.staging import entity_name
from docketry.sources.catalog import Sources, read_source


def profile_referential_integrity(
    child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Return one row of metrics on how the child keys match the parent keys.

    Both inputs must have a single column. Their keys are counted in one aggregation, which gives the
    join cardinality without the cost of running the join.
    """
    child_keys = child_df.toDF("value").withColumn("is_child", lit(True))
    parent_keys = parent_df.toDF("value").dropna().withColumn("is_child", lit(False))
    by_key = child_keys.unionByName(parent_keys).groupBy("value")
    by_key = by_key.agg(
        count_if("is_child").alias("children"),
        count_if(~col("is_child")).alias("parents"),
    )
    match_count = col("parents")
    weights: dict[str, Column] = {
        "child_rows": lit(1),
        "null_refs": isnull("value"),
        "orphans": isnotnull("value") & (match_count == 0),
        "single_matches": match_count == 1,
        "multiple_matches": match_count > 1,
        "joined_rows": match_count,
    }
    metrics = {
        name: F.sum(col("children") * weight.cast("bigint"))
        for name, weight in weights.items()
    }
    return by_key.agg(
        *(coalesce(total, lit(0)).alias(name) for name, total in metrics.items())
    )


def source_reference_audit(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count the rows that a join would drop or fan out for each foreign key relationship between the sources."""
    read_table = cache(partial(read_source, spark, sources))
    relations = {
        "event_card": (("status_event", "parentdocunids"), ("resource_card", "unid")),
        "visa_approval": (("visa", "mostparentdocunid"), ("approval", "unid")),
        "visa_position": (("visa", "author_ln_edit"), ("org_structure", "acl_staffln")),
        "party_filing": (("filing_party", "parentdocunid"), ("filing", "unid")),
        "party_entity": (
            ("filing_party", "jur_person_name"),
            ("legal_entity", entity_name()),
        ),
        "approval_index": (("approval", "id"), ("approval_index", "id")),
    }
    profiles = []
    for relation, join_sides in relations.items():
        profile = profile_referential_integrity(
            *(read_table(source).select(column) for source, column in join_sides)
        )
        profiles.append(profile.select(lit(relation).alias("relation"), "*"))
    return reduce(DataFrame.unionByName, profiles)
