"""Predict equipment categories from name tokens and equipment function."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    sort_array,
    struct,
    trim,
    xxhash64,
)

from docketry.functions.periods import start_of_day, timestamp_ntz_literal
from docketry.functions.text import is_not_blank
from docketry.operators.skew import spread_join
from docketry.sources.catalog import Sources, read_source
from docketry.sources.scratch import materialize

# Weight of a feature's overall frequency in its likelihood, so that one unseen feature cannot rule out a category.
SMOOTHING = 0.05


def _extract_features() -> Column:
    """Return the distinct name tokens plus the function as one token. Model numbers are dropped as uninformative."""
    name_tokens = regexp_extract_all(
        lower(coalesce("unit", lit(""))), lit(r"\p{L}{2,}"), 0
    )
    function_token = concat(
        lit("function:"), lower(trim(coalesce("function_unit", lit(""))))
    )
    return sort_array(array_distinct(array_append(name_tokens, function_token)))


def _fit_naive_bayes(
    train_df: DataFrame, category_counts: DataFrame, total: int
) -> DataFrame:
    """Fit naive Bayes and return the log-odds weight of each observed feature-category pair."""
    pair_counts = materialize(
        train_df.withColumn("clue", explode("clues"))
        .groupBy("clue", "category")
        .count()
    )
    feature_shares = pair_counts.groupBy("clue").agg(
        (F.sum("count") / total).alias("overall_share")
    )
    lift = col("count") / col("size") / col("overall_share")
    return spread_join(
        spread_join(pair_counts, category_counts, ["category"]),
        feature_shares,
        ["clue"],
    ).select(
        "clue",
        "category",
        log("size").alias("prior"),
        log1p(lift * (1 - SMOOTHING) / SMOOTHING).alias("weight"),
    )


def _classify(feature_sets: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the most likely category for each feature set, among the categories that share a feature with it."""
    evidence = spread_join(
        feature_sets.withColumn("clue", explode("clues")), weights, ["clue"]
    )
    score = F.round(col("prior") + F.sum("weight"), 9)
    scores = evidence.groupBy("clues_key", "category", "prior").agg(
        score.alias("score")
    )
    odds = scores.withColumn(
        "odds", exp(col("score") - F.max("score").over(Window.partitionBy("clues_key")))
    )
    return odds.groupBy("clues_key").agg(
        max_by("category", struct("score", "category")).alias("suggested_category"),
        F.round(1 / F.sum("odds"), 6).alias("confidence"),
    )


def equipment_category_suggestions(
    spark: SparkSession, sources: Sources, *, cutoff: date = date(2023, 10, 1)
) -> DataFrame:
    """Suggest categories for current uncategorised items, training on those categorised before ``cutoff``.

    Items categorised later are also scored and marked ``held_out``, so that accuracy can be measured.
    Items with no known features fall back to the most common category, with that category's share as confidence.
    """
    is_training = is_not_blank("category") & coalesce(
        col("modified") < timestamp_ntz_literal(start_of_day(cutoff)), lit(False)
    )
    items = (
        read_source(spark, sources, "equipment")
        .filter(col("last_version") == 1)
        .withColumn("clues", _extract_features())
    )
    train_df = items.filter(is_training)
    scoring_df = items.filter(~is_training).select(
        "id", is_not_blank("category").alias("held_out"), "clues"
    )
    scoring_df = scoring_df.withColumn("clues_key", xxhash64("clues"))

    category_counts = train_df.groupBy("category").agg(count("*").alias("size"))
    most_common, total = category_counts.agg(
        F.max(struct("size", "category")), F.sum("size")
    ).first()
    # Many items have identical features, so classify each distinct feature set only once.
    feature_sets = scoring_df.select("clues_key", "clues").distinct()
    predictions = _classify(
        feature_sets, _fit_naive_bayes(train_df, category_counts, total or 1)
    )
    suggestions = spread_join(
        scoring_df.drop("clues"), predictions, ["clues_key"], "left", probe=scoring_df
    ).drop("clues_key")
    if most_common is None:
        return suggestions
    return suggestions.fillna(
        {
            "suggested_category": most_common["category"],
            "confidence": most_common["size"] / total,
        }
    )
