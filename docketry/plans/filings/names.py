"""Match party names to entity names that differ in case, whitespace or spelling."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lower, translate, trim

from docketry.defaults import AS_OF
from docketry.functions.text import fold_case
from docketry.operators.similarity import edit_distance_join
from docketry.operators.skew import spread_join
from docketry.plans.filings.staging import (
    ReserveRules,
    entity_name,
    get_reporting_entities,
    get_reporting_year,
    filter_reserve_statements,
    join_parties,
)
from docketry.sources.catalog import Sources, read_source
from docketry.sources.scratch import materialize


def entity_party_collated_match(
    spark: SparkSession,
    sources: Sources,
    *,
    as_of: datetime = AS_OF,
    rules: ReserveRules = ReserveRules()
) -> DataFrame:
    """Count each entity's filings by exact name match and by a match that ignores case and trailing spaces.

    The latter follows the source databases' collation, so the difference shows what ``collate_names`` would change.
    """
    entities = (
        get_reporting_entities(spark, sources, rules)
        .accepted.select("unid", "full_name")
        .distinct()
    )
    statements = filter_reserve_statements(
        read_source(spark, sources, "filing"), [get_reporting_year(as_of)], rules
    ).accepted
    filings = materialize(join_parties(statements.select("unid"), sources, rules))
    for count_col, key_fn in (("exact_filings", col), ("collated_filings", fold_case)):
        grouped_by_name = filings.groupBy(key_fn("jur_person_name").alias("name_key"))
        counts = grouped_by_name.agg(count_distinct("unid").alias(count_col))
        keyed_entities = entities.withColumn("name_key", key_fn("full_name"))
        entities = (
            spread_join(keyed_entities, counts, ["name_key"], "left")
            .drop("name_key")
            .fillna(0, count_col)
        )
    return entities


def _normalize_name(name: Column | str) -> Column:
    """Lowercase, replace ё with е, remove quotes and trim, so these differences do not count as typos."""
    return trim(translate(lower(name), 'ё«»"', "е"))


def party_name_fuzzy_match(
    spark: SparkSession, sources: Sources, *, max_edits: int = 2
) -> DataFrame:
    """For each unmatched party name, suggest all entity names within an edit distance of ``max_edits``."""
    entity_names = (
        read_source(spark, sources, "legal_entity")
        .select(entity_name().alias("full_name"))
        .dropna()
        .distinct()
    )
    entities = materialize(
        entity_names.withColumn("target", _normalize_name("full_name"))
    )
    party_names = (
        read_source(spark, sources, "filing_party")
        .select("jur_person_name")
        .dropna()
        .distinct()
    )
    unmatched = party_names.join(
        entities, col("jur_person_name") == col("full_name"), "left_anti"
    )
    unmatched = materialize(
        unmatched.withColumn("query", _normalize_name("jur_person_name"))
    )

    fuzzy_matches = edit_distance_join(
        unmatched.select("query"), entities.select("target"), max_edits
    )
    return (
        fuzzy_matches.join(unmatched, "query")
        .join(entities, "target")
        .select("jur_person_name", "full_name", "distance")
    )
