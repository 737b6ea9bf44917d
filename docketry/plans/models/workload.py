"""Forecast next month's signatures per signer and day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    datediff,
    explode,
    get,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    to_date,
    try_divide,
    try_element_at,
)

from docketry.functions.periods import month_start
from docketry.plans.approvals.visas import SIGNER, filter_first_level
from docketry.sources.catalog import Sources, read_source
from docketry.sources.scratch import materialize

# Exponential decay half-lives, in days. Total volume changes faster than the signers' shares of it.
VOLUME_HALF_LIFE = 28
SHARE_HALF_LIFE = 120


def _decayed_visa_sum(start: date, half_life: int) -> Column:
    return F.sum(col("visas") * F.pow(0.5, datediff(lit(start), "day") / half_life))


def _forecast_weekday_volumes(history: DataFrame, start: date) -> list[float]:
    """Return the expected signature count across all signers for each weekday, starting with Monday."""
    weekday_stats = (
        history.groupBy(F.weekday("day"))
        .agg(_decayed_visa_sum(start, VOLUME_HALF_LIFE), F.min("day"))
        .collect()
    )
    history_days = max(
        ((start - first_day).days for _, _, first_day in weekday_stats), default=0
    )
    volumes = [0.0] * 7
    for weekday, decayed_sum, _ in weekday_stats:
        # Sum the weights over calendar days rather than rows, so that days without signatures count as zero.
        ages = range((start.weekday() - weekday - 1) % 7 + 1, history_days + 1, 7)
        volumes[weekday] = decayed_sum / sum(
            0.5 ** (age / VOLUME_HALF_LIFE) for age in ages
        )
    return volumes


def visa_workload_forecast(
    spark: SparkSession, sources: Sources, *, month: date = date(2024, 1, 1)
) -> DataFrame:
    """Forecast each known signer's daily first-level signatures for ``month`` from earlier history.

    Most signers have too little data for an individual model, so total volume is forecast per weekday and
    allocated by each signer's recent share. ``actual`` is the observed count, included for evaluation only.
    """
    start = month_start(month)
    end = month_start(month, 1)
    visas = filter_first_level(read_source(spark, sources, "visa")).withColumn(
        "day", to_date("created")
    )
    signed_visas = visas.filter(isnotnull(SIGNER) & (col("day") < lit(end)))
    daily_counts = materialize(
        signed_visas.groupBy(SIGNER, "day").agg(count_distinct("id").alias("visas"))
    )
    history = daily_counts.filter(col("day") < lit(start))

    signers = history.groupBy(SIGNER).agg(
        _decayed_visa_sum(start, SHARE_HALF_LIFE).alias("recent")
    )
    share = try_divide(
        "recent", history.agg(_decayed_visa_sum(start, SHARE_HALF_LIFE)).scalar()
    )
    volume = get(
        lit(_forecast_weekday_volumes(history, start)), F.weekday("forecast_day")
    )
    visas_by_day = map_from_entries(collect_list(struct("day", "visas")))
    actuals = (
        daily_counts.filter(col("day") >= lit(start))
        .groupBy(SIGNER)
        .agg(visas_by_day.alias("by_day"))
    )
    return (
        signers.join(actuals, SIGNER, "left")
        .withColumn(
            "forecast_day", explode(sequence(lit(start), lit(end - timedelta(days=1))))
        )
        .select(
            SIGNER,
            "forecast_day",
            coalesce(try_element_at("by_day", "forecast_day"), lit(0)).alias("actual"),
            F.round(coalesce(share * volume, lit(0.0)), 6).alias("forecast"),
        )
    )
