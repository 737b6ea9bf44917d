"""Predict the risk that a newly drafted filing will miss its deadline."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    to_date,
    when,
    xxhash64,
    year,
)

from docketry.functions.deadlines import (
    FILING_DEADLINE_DAYS,
    ON_TIME,
    confirmed_at,
    filing_deadline,
    violation_type,
)
from docketry.functions.periods import elapsed_units
from docketry.functions.text import is_not_blank
from docketry.operators.skew import spread_join
from docketry.sources.catalog import Sources, read_source
from docketry.sources.scratch import materialize

# Pseudo-count that shrinks party and author miss rates towards the overall miss rate.
PRIOR_FILINGS = 3

FEATURES = ("days_left", "undated", "drafted_late", "party_record", "author_record")

_AUTHOR_COL = "initiator_ln_edit"


def _aggregate_outcomes(outcomes: DataFrame, key: str) -> DataFrame:
    return outcomes.groupBy(key, "learning_year").agg(
        *(F.sum(name).alias(name) for name in ("known", "misses"))
    )


def _aggregate_leave_one_year_out(outcomes: DataFrame, key: str) -> DataFrame:
    """For each key and year, sum the outcomes of the *other* training years. Filings being scored use all of them.

    Excluding a filing's own year prevents target leakage from the filing and its duplicates.
    """
    other_year_totals = {
        name: F.sum(name).over(Window.partitionBy(key)) - col(name)
        for name in ("known", "misses")
    }
    return _aggregate_outcomes(outcomes, key).withColumns(other_year_totals)


def _aggregate_party_history(filings: DataFrame, parties: DataFrame) -> DataFrame:
    """For each document and year, sum the leave-one-year-out outcomes of all its parties."""
    # Names are only compared for equality, so a hash is sufficient.
    party_keys = parties.filter(is_not_blank("jur_person_name")).select(
        "parentdocunid", xxhash64("jur_person_name")
    )
    party_keys = party_keys.toDF("unid", "party")
    outcomes = spread_join(
        party_keys.distinct(),
        _aggregate_outcomes(filings, "unid"),
        ["unid"],
        probe=party_keys,
    )
    join_keys = ["party", "learning_year"]
    history = spread_join(
        outcomes.select("unid", *join_keys),
        _aggregate_leave_one_year_out(outcomes, "party"),
        join_keys,
        null_safe=True,
    )
    return _aggregate_outcomes(history, "unid")


def _build_features(
    filings: DataFrame, parties: DataFrame, miss_rate: float
) -> DataFrame:
    """Compute ``FEATURES`` for each filing, discretised so that identical rows can form one weighted training row."""
    histories = {
        "party_record": ("unid", _aggregate_party_history(filings, parties)),
        "author_record": (
            _AUTHOR_COL,
            _aggregate_leave_one_year_out(
                filings.filter(is_not_blank(_AUTHOR_COL)), _AUTHOR_COL
            ),
        ),
    }
    smoothed_rate = F.round(
        (col("misses") + PRIOR_FILINGS * miss_rate) / (col("known") + PRIOR_FILINGS), 2
    )
    with_features = filings
    for feature, (key, history) in histories.items():
        join_keys = [key, "learning_year"]
        rates = history.select(*join_keys, smoothed_rate.alias(feature))
        with_features = spread_join(
            with_features, rates, join_keys, "left", null_safe=True, probe=filings
        )
    filings = with_features.fillna(miss_rate, list(histories))

    deadline_end = date_add(filing_deadline("period_date"), 1).cast("timestamp_ntz")
    days_left = elapsed_units(col("created"), deadline_end, timedelta(hours=12)) / 2
    timing_features = {
        "days_left": least(greatest(days_left, lit(0)), lit(FILING_DEADLINE_DAYS)),
        "undated": isnull("created").cast("double"),
        "drafted_late": coalesce(col("created") >= deadline_end, lit(False)).cast(
            "double"
        ),
    }
    return filings.withColumns(timing_features).select(
        "id", "missed", "known", *FEATURES
    )


def _fit_risk_model(features: DataFrame) -> Column:
    """Fit a logistic regression and return its prediction as a column expression."""
    label = col("missed").cast("double").alias("label")
    train_df = features.filter(col("known") == 1).groupBy(label, *FEATURES).count()
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(weightCol="count", regParam=0.001, maxIter=50).fit(
        vectors
    )
    # Round the coefficients for reproducibility: their last digits depend on task completion order.
    intercept, *weights = (
        round(float(value), 4) for value in (model.intercept, *model.coefficients)
    )
    margin = intercept + sum(
        weight * col(name) for name, weight in zip(FEATURES, weights)
    )
    return 1 / (1 + exp(-margin))


def late_filing_risk(
    spark: SparkSession, sources: Sources, *, cutoff: date = date(2023, 12, 31)
) -> DataFrame:
    """Predict the risk of missing the confirmation deadline for filings with a period date on or after ``cutoff``.

    A logistic regression is trained on earlier periods, using the time left at the first draft and the historical
    miss rates of the filing's parties and author. ``missed`` is the observed outcome, included for evaluation only.
    """
    missed = violation_type(confirmed_at(), filing_deadline("period_date")) != ON_TIME
    period_end = to_date("period_date")
    is_training = period_end < lit(cutoff)
    filings = read_source(spark, sources, "filing").filter(isnotnull("period_date"))
    filings = filings.withColumns(
        {
            "missed": missed,
            "known": is_training.cast("int"),
            "misses": (is_training & missed).cast("int"),
            "learning_year": when(is_training, year(period_end)),
        }
    )
    train_count, miss_count = (
        filings.filter(is_training).agg(count("*"), count_if("missed")).first()
    )
    miss_rate = (miss_count + 1) / (train_count + 2)
    if miss_count in (0, train_count):
        return filings.filter(~is_training).select(
            "id", "missed", lit(miss_rate).alias("risk")
        )

    features = materialize(
        _build_features(filings, read_source(spark, sources, "filing_party"), miss_rate)
    )
    return features.filter(col("known") == 0).select(
        "id", "missed", _fit_risk_model(features).alias("risk")
    )
