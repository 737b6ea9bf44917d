"""Tests that sliced windows, ordered concatenation and global row numbering match their single-task equivalents."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from docketry.operators.numbering import number_distinct_rows, number_rows, with_rank
from docketry.operators.ordering import (
    Ordering,
    next_row,
    group_size,
    last_non_null,
    previous_row,
    row_number,
)
from tests.support import (
    assert_rows_equal,
    at,
    make_df,
    largest_partition_share,
    collect_row_counts,
    settings,
)

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture(params=[0, 1])
def events(spark, request):
    rng = random.Random(request.param)
    keys = ["hot"] * 12 + [None] * 6 + ["", *"abcdefghijklmnopqrst"]
    timestamps = [
        None,
        *(
            at("2023-03-12 02:30") + timedelta(microseconds=offset)
            for offset in range(12)
        ),
    ]
    notes = [None] * 60 + ["x", "y", ""]
    rows = [
        (rng.choice(keys), rng.choice(timestamps), row_id, rng.choice(notes))
        for row_id in range(1500)
    ]
    return make_df(
        spark, "key string, time timestamp_ntz, id bigint, note string", rows
    )


def test_sliced_window_functions_match_native_windows(events, full_probe):
    ordering = Ordering.fit(events, ["key"], ["time", "id"])
    assert ordering.is_cut is not None
    sliced_df = ordering.annotate(
        events,
        number=row_number(),
        size=group_size(),
        before=previous_row("id", "note"),
        after=next_row("note"),
        known=last_non_null(col("note")),
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = events.select(
        "*",
        F.row_number().over(window),
        count("*").over(Window.partitionBy("key")),
        lag(struct("id", "note")).over(window),
        lead(struct("note")).over(window),
        last("note", ignorenulls=True).over(window),
    )
    assert collect_row_counts(sliced_df) == collect_row_counts(expected_df)


def test_previous_row_skips_empty_slices(events, full_probe):
    sparse_df = events.filter(col("id") % 100 == 0)
    sliced_df = Ordering.fit(events, ["key"], ["time", "id"]).annotate(
        sparse_df, before=previous_row("id")
    )
    expected_df = sparse_df.withColumn(
        "before",
        lag(struct("id")).over(Window.partitionBy("key").orderBy("time", "id")),
    )
    assert collect_row_counts(sliced_df) == collect_row_counts(expected_df)


def test_concat_preserves_order_and_skips_nulls(events, full_probe):
    entries_by_key = defaultdict(list)
    for row in events.orderBy("time", "id").collect():
        entries_by_key[row.key].append(
            None if row.note is None else f"{row.note}{row.id}"
        )
    expected = [
        (key, len(entries), ";".join(filter(None, entries)) or None)
        for key, entries in entries_by_key.items()
    ]
    result_df = Ordering.fit(events, ["key"], ["time", "id"]).concat(
        events, concat("note", "id"), ";"
    )
    assert_rows_equal(result_df, expected)


def test_hot_key_is_split_across_partitions_despite_equal_timestamps(spark):
    key = when(col("id") % 2 == 0, lit(0)).otherwise(col("id"))
    timestamp = lit("2024-01-01 00:00:00.000123").cast("timestamp_ntz")
    skewed_df = spark.range(60_000).withColumns({"key": key, "time": timestamp})
    with settings(
        spark, {**NO_PARTITION_COALESCING, "spark.sql.shuffle.partitions": 32}
    ):
        numbered_df = Ordering.fit(skewed_df, ["key"], ["time", "id"]).annotate(
            skewed_df, number=row_number()
        )
        assert largest_partition_share(numbered_df) < 0.1


def test_row_numbers_are_consecutive_across_partitions(spark, events):
    with settings(spark, NO_PARTITION_COALESCING):
        numbered_df = number_rows(events, ["time", desc("id")], "number")
    assert len(numbered_df.inputFiles()) > 1
    sorted_rows = events.orderBy("time", desc("id")).collect()
    assert_rows_equal(
        numbered_df, [(*row, row_num) for row_num, row in enumerate(sorted_rows, 1)]
    )


@pytest.mark.parametrize("key", ["id % 2000", "IF(id < 2000, id, 7)"])
def test_number_distinct_rows_deduplicates_uniform_and_skewed_keys(
    spark, full_probe, key
):
    df = (
        spark.range(5000)
        .selectExpr(f"{key} AS id")
        .withColumn("time", expr("NULLIF(id % 10, 0)"))
    )
    with settings(spark, NO_PARTITION_COALESCING):
        numbered_df = number_distinct_rows(df, ["time"], "id", "number")
    sorted_ids = sorted(range(2000), key=lambda row_id: (row_id % 10, row_id))
    assert len(numbered_df.inputFiles()) > 1
    assert_rows_equal(
        numbered_df,
        [
            (row_id, row_id % 10 or None, row_num)
            for row_num, row_id in enumerate(sorted_ids, 1)
        ],
    )


def test_ties_share_rank_and_leave_gaps(spark):
    scores_df = make_df(
        spark,
        "name string, score int",
        [("a", 5), ("b", 9), (None, 5), ("d", 0), ("e", 9)],
    )
    with settings(spark, NO_PARTITION_COALESCING):
        ranked_df = with_rank(scores_df, "score", "place")
    assert_rows_equal(
        ranked_df, [("b", 9, 1), ("e", 9, 1), ("a", 5, 3), (None, 5, 3), ("d", 0, 5)]
    )
