"""Estimate approval durations from the information available when an approval starts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    get,
    isnotnull,
    lit,
    log1p,
    to_date,
    weekday,
    when,
)

from docketry.functions.periods import start_of_day, timestamp_ntz_literal
from docketry.functions.text import fold_case
from docketry.operators.skew import spread_join
from docketry.plans.approvals.timing import turnaround_seconds
from docketry.sources.catalog import Sources, read_source

# Pseudo-counts that shrink each type's mean towards the overall mean, and each weekday's towards its type's mean.
TYPE_PRIOR_WEIGHT = 1
WEEKDAY_PRIOR_WEIGHT = 10


def _smoothed_mean(value: Column, prior_mean: Column, prior_weight: int) -> Column:
    return (coalesce(F.sum(value), lit(0.0)) + prior_weight * prior_mean) / (
        count(value) + prior_weight
    )


def approval_duration_estimates(
    spark: SparkSession, sources: Sources, *, cutoff: date = date(2023, 12, 1)
) -> DataFrame:
    """Predict the seconds to confirmation for approvals started on or after ``cutoff``.

    The model is trained on approvals confirmed before ``cutoff``. It predicts the geometric mean for the approval's
    type and start weekday, which captures weekend delays. Durations are skewed, and the geometric mean approximates
    their median using only sums. Sparse groups are smoothed towards their parent group's mean. ``actual_s`` is the
    observed duration, included for evaluation only.
    """
    approvals = read_source(spark, sources, "approval").withColumns(
        {
            "kind": fold_case("type_project"),
            "weekday": weekday(to_date("created")),
            "actual_s": turnaround_seconds(),
        }
    )
    cutoff_ts = timestamp_ntz_literal(start_of_day(cutoff))
    train_df = approvals.filter(
        isnotnull("actual_s") & (col("statconfirmdate") < cutoff_ts)
    )
    log_seconds = log1p("actual_s")
    overall_mean = lit(train_df.agg(avg(log_seconds)).first()[0]).cast("double")

    type_mean = _smoothed_mean(log_seconds, overall_mean, TYPE_PRIOR_WEIGHT)
    weekday_means = (
        _smoothed_mean(
            when(col("weekday") == d, log_seconds), type_mean, WEEKDAY_PRIOR_WEIGHT
        )
        for d in range(7)
    )
    model = train_df.groupBy("kind").agg(array(*weekday_means).alias("by_weekday"))

    scoring_df = approvals.filter(col("created") >= cutoff_ts).select(
        "id", "kind", "weekday", "actual_s"
    )
    prediction = F.round(expm1(coalesce(get("by_weekday", "weekday"), overall_mean)))
    with_model = spread_join(scoring_df, model, ["kind"], "left", null_safe=True)
    return with_model.select("id", "actual_s", prediction.alias("predicted_s"))
