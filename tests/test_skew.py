"""Tests that joins on hot keys match plain join results and reduce partition skew."""

import pytest
from pyspark.sql.functions import col, expr, lit, when

from docketry.operators.skew import HotKeys, spread_join
from tests.support import (
    NO_BROADCAST,
    get_executed_plan,
    make_df,
    largest_partition_share,
    collect_row_counts,
    settings,
)


def make_skewed_df(spark, rows=60_000):
    key = when(col("id") % 2 == 0, lit(0)).otherwise(col("id") % 5000)
    return spark.range(rows, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_plain_join(spark, full_probe, how, null_safe):
    keys = ["hot"] * 40 + [None] * 30 + ["hot orphan"] * 20 + ["", "cold", "orphan"]
    left_df = make_df(
        spark, "key string, a int", [(key, i % 7) for i, key in enumerate(keys)]
    )
    right_df = make_df(
        spark,
        "key string, b int",
        [("hot", 1), ("hot", 1), (None, 2), ("cold", 3), ("", 4), ("other", 5)],
    )
    renamed_right_df = right_df.withColumnRenamed("key", "other")
    expected_df = left_df.join(
        renamed_right_df, expr("key <=> other" if null_safe else "key = other"), how
    ).drop("other")
    salted_df = spread_join(
        left_df, right_df, ["key"], how, null_safe=null_safe, probe=left_df
    )
    assert salted_df.columns == expected_df.columns
    assert collect_row_counts(salted_df) == collect_row_counts(expected_df)


def test_only_skewed_keys_are_detected_as_hot(spark):
    assert len(HotKeys.find(make_skewed_df(spark), ["key"]).pieces) == 1
    assert HotKeys.find(make_skewed_df(spark), ["id"]) is None
    assert HotKeys.find(make_skewed_df(spark, rows=0), ["key"]) is None


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct rows", "identical rows"]
)
def test_salting_distributes_hot_key_across_partitions(spark, columns):
    skewed_df = make_skewed_df(spark).select(*columns)
    with settings(
        spark,
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        },
    ):
        assert (
            largest_partition_share(
                spread_join(
                    skewed_df,
                    skewed_df.groupBy("key").count(),
                    ["key"],
                    probe=skewed_df,
                )
            )
            < 0.25
        )


def test_aqe_splits_skewed_partitions_in_join_with_aggregate(spark):
    aqe_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    skewed_df = make_skewed_df(spark)
    key_counts_df = skewed_df.groupBy("key").count()
    with settings(spark, {**NO_BROADCAST, **aqe_conf}):
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(key_counts_df, "key")
        )
        assert "skew=true" in get_executed_plan(
            spread_join(skewed_df, key_counts_df, ["key"])
        )


def test_rejects_unsupported_join_type_and_mismatched_key_types(spark):
    skewed_df = make_skewed_df(spark)
    with pytest.raises(ValueError, match="full"):
        spread_join(skewed_df, skewed_df, ["key"], "full")
    with pytest.raises(TypeError, match="key"):
        spread_join(skewed_df, skewed_df.select(col("key").cast("int")), ["key"])
