"""Detect days on which an editor reactivated unusually many cards, inflating the update count."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    signum,
    sqrt,
    to_date,
    when,
)

from docketry.functions.periods import interval_literal
from docketry.functions.text import is_not_blank
from docketry.operators.ordering import Ordering, previous_row
from docketry.operators.skew import spread_join
from docketry.plans.status_log.events import (
    ACTIVATED,
    DOCUMENT_COL,
    EDITOR_COL,
    EVENT_TIME_COL,
    filter_complete_events,
)
from docketry.sources.catalog import Sources, read_source
from docketry.sources.scratch import materialize

# Pseudo-count that shrinks each editor's baseline reactivation rate towards the rate across all editors.
PRIOR_ACTIVATIONS = 10


def _count_daily_activations(
    events: DataFrame, cards: DataFrame, repeat_days: int
) -> DataFrame:
    """Count resource card activations, and reactivations within ``repeat_days``, per editor and day."""
    activations = filter_complete_events(events).filter(col("statuscode") == ACTIVATED)
    activations = activations.select("id", DOCUMENT_COL, EVENT_TIME_COL, EDITOR_COL)
    card_ids = cards.select(col("unid").alias(DOCUMENT_COL)).distinct()
    card_activations = spread_join(
        activations.distinct(), card_ids, [DOCUMENT_COL], "left_semi", probe=activations
    )
    with_previous = Ordering.fit(
        activations, [DOCUMENT_COL], [EVENT_TIME_COL, "id"]
    ).annotate(card_activations, before=previous_row(EVENT_TIME_COL))
    is_reactivation = col(EVENT_TIME_COL) - col("before")[
        EVENT_TIME_COL
    ] <= interval_literal(timedelta(days=repeat_days))
    return (
        with_previous.filter(is_not_blank(EDITOR_COL))
        .groupBy(EDITOR_COL, to_date(EVENT_TIME_COL).alias("activity_day"))
        .agg(
            F.count("*").alias("activations"),
            count_if(is_reactivation).alias("reactivations"),
            count_distinct(when(is_reactivation, col(DOCUMENT_COL))).alias("cards"),
        )
    )


def _deviance_residual(observed: Column, expected: Column, trials: Column) -> Column:
    """Return the signed square root of the binomial deviance, which can be interpreted like a z-score."""

    def deviance_term(count: Column, mean: Column) -> Column:
        return when(count > 0, count * log(count / mean)).otherwise(0.0)

    deviance = 2 * (
        deviance_term(observed, expected)
        + deviance_term(trials - observed, trials - expected)
    )
    return signum(observed - expected) * sqrt(greatest(deviance, lit(0.0)))


def unusual_editor_activity(
    spark: SparkSession,
    sources: Sources,
    *,
    repeat_days: int = 7,
    min_score: float = 3.0,
    min_reactivations: int = 3
) -> DataFrame:
    """Score each day on which an editor reactivated cards against that editor's baseline.

    A reactivation is an activation within ``repeat_days`` of the card's previous one. The baseline is the editor's
    smoothed reactivation rate on all other days, so neither high volume alone nor a bot's routine activity is
    anomalous. ``expected`` is the baseline rate times the day's activations, and ``score`` is the deviance
    residual. A day is ``flagged`` if it reaches both ``min_score`` and ``min_reactivations``.
    """
    events, cards = (
        read_source(spark, sources, name) for name in ("status_event", "resource_card")
    )
    daily_counts = materialize(_count_daily_activations(events, cards, repeat_days))
    observed = col("reactivations")
    trials = col("activations")
    overall_rate = daily_counts.agg(
        (F.sum(observed) + 1) / (F.sum(trials) + 2)
    ).scalar()
    # There is one row per editor and day, so the number of days bounds the window partition size.
    other_observed, other_trials = (
        F.sum(count).over(Window.partitionBy(EDITOR_COL)) - count
        for count in (observed, trials)
    )
    baseline_rate = (other_observed + PRIOR_ACTIVATIONS * overall_rate) / (
        other_trials + PRIOR_ACTIVATIONS
    )
    return (
        daily_counts.withColumn("expected", baseline_rate * trials)
        .filter(observed > 0)
        .withColumn(
            "score", F.round(_deviance_residual(observed, col("expected"), trials), 6)
        )
        .withColumn(
            "flagged", (col("score") >= min_score) & (observed >= min_reactivations)
        )
    )
