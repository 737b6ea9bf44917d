"""Tests for placeholders, first-occurrence flags, tabulation, validation and version selection."""

from datetime import date

from pyspark.sql.functions import col, count, lit

from docketry.operators.count_once import flag_first_occurrences
from docketry.operators.placeholders import (
    values_to_dataframe,
    with_placeholder_if_empty,
    with_group_placeholders,
)
from docketry.operators.tabulation import (
    infer_pivot_columns,
    crosstab,
    subtotals,
    with_total_row,
)
from docketry.operators.validation import check_rules, conform_to_schema
from docketry.operators.versions import month_end_spans, latest_per_key, totals_by_month
from tests.support import assert_rows_equal, at, make_df


def test_placeholder_is_added_only_to_empty_report(spark):
    report_df = make_df(spark, "label string, day date, cnt bigint", [("x", None, 1)])
    placeholder = {"label": "nothing", "cnt": 0}
    assert_rows_equal(
        with_placeholder_if_empty(report_df, placeholder), [("x", None, 1)]
    )
    placeholder_df = with_placeholder_if_empty(report_df.filter("cnt > 1"), placeholder)
    assert placeholder_df.dtypes == report_df.dtypes
    assert_rows_equal(placeholder_df, [("nothing", None, 0)])


def test_each_empty_group_gets_one_placeholder(spark):
    report_df = make_df(spark, "year int, cnt int", [(1, 1), (1, 1)])
    filled_df = with_group_placeholders(
        report_df, values_to_dataframe(spark, "year", [1, 2, 3]), {"cnt": 0}
    )
    assert_rows_equal(filled_df, [(1, 1), (1, 1), (2, 0), (3, 0)])


def test_items_are_attributed_to_first_owner_per_scope(spark):
    rows = [
        (1, 1, "p", "b", 2),
        (2, 1, "p", "a", 1),
        (3, 1, None, "a", 3),
        (4, 1, None, None, 3),
        (5, 2, "p", "b", 9),
    ]
    signatures_df = make_df(
        spark, "id int, month int, project string, person string, turn int", rows
    )
    flagged_df = flag_first_occurrences(
        signatures_df,
        item="project",
        owner="person",
        row_id="id",
        order=["turn"],
        scope=["month"],
    )
    assert_rows_equal(
        flagged_df.select(
            "id", "item_flag", "owner_flag", "owner_items", "total_items"
        ),
        [
            (1, 0, 1, 0, 2),
            (2, 1, 1, 2, 2),
            (3, 1, 0, 2, 2),
            (4, 0, 1, 0, 2),
            (5, 1, 1, 1, 1),
        ],
    )


def test_depth_distinguishes_subtotals_from_null_keys(spark):
    df = make_df(
        spark,
        "a string, b string, n int",
        [("x", None, 1), ("x", "", 2), (None, "y", 4)],
    )
    detail_rows = [(2, "x", None, 1), (2, "x", "", 2), (2, None, "y", 4)]
    rollup_rows = [(1, "x", None, 3), (1, None, None, 4), (0, None, None, 7)]
    assert_rows_equal(
        subtotals(df, ["a", "b"], "n", "total"), detail_rows + rollup_rows
    )


def test_pivot_handles_special_characters_and_name_collisions(spark):
    rows = [("r", "a.b`c", 1), ("r", "Kind", 2), (None, "kind", 4), (None, "TOTAL", 8)]
    df = make_df(spark, "row string, kind string, n int", rows)
    pivot_df = crosstab(
        df,
        "row",
        "kind",
        infer_pivot_columns(df, "kind", ["row", "total"]),
        "n",
        "total",
    )
    assert pivot_df.columns == [
        "row",
        "Kind",
        "TOTAL (2)",
        "a.b`c",
        "kind (2)",
        "total",
    ]
    expected = [
        (False, "r", 2, 0, 1, 0, 3),
        (False, None, 0, 8, 0, 4, 12),
        (True, None, 2, 8, 1, 4, 15),
    ]
    assert_rows_equal(with_total_row(pivot_df, "row"), expected)


def test_infer_pivot_columns_has_no_cardinality_limit(spark):
    assert (
        len(
            infer_pivot_columns(
                spark.range(10_001).select(col("id").cast("string")), "id", []
            )
        )
        == 10_001
    )


def test_rejected_rows_list_all_violated_rules(spark):
    df = make_df(spark, "n int", [(1,), (2,), (12,), (None,)])
    accepted_df, rejected_df = check_rules(
        df, {"even": col("n") % 2 == 0, "large": col("n") > 9}
    )
    assert_rows_equal(accepted_df, [(1,), (None,)])
    assert_rows_equal(rejected_df, [(2, ["even"]), (12, ["even", "large"])])


def test_conform_to_schema_maps_by_position_without_truncating(spark):
    df = make_df(spark, "x string, y int", [("яяя", 1), ("ab  ", 2), (None, 3)])
    accepted_df, rejected_df = conform_to_schema(df, "code varchar(3), amount bigint")
    assert accepted_df.dtypes == [("code", "string"), ("amount", "bigint")]
    assert_rows_equal(accepted_df, [("яяя", 1), (None, 3)])
    assert_rows_equal(rejected_df, [("ab  ", 2, ["long_code"])])


def test_latest_per_key_preserves_nulls(spark):
    df = make_df(
        spark,
        "key int, time int, id int, note string",
        [(1, None, 9, "a"), (1, 5, 1, "b"), (1, 5, 2, None)],
    )
    assert_rows_equal(
        latest_per_key(df, ["key"], ["time", "id"], copies=count("*")),
        [(1, 5, 2, None, 3)],
    )


def test_state_is_forward_filled_across_missing_months(spark):
    history = [
        ("2020-05-01", "old"),
        ("2022-07-01", "a"),
        ("2023-03-01", "b"),
        ("2023-03-31 23:59:59.999", "c"),
    ]
    rows = [
        (1, at(timestamp), row_id, state)
        for row_id, (timestamp, state) in enumerate([*history, ("2023-05-01", "later")])
    ]
    versions_df = make_df(
        spark, "key int, time timestamp_ntz, id int, state string", rows
    )
    spans_df = month_end_spans(
        versions_df, "key", "time", "id", date(2023, 1, 1), date(2023, 4, 1)
    )
    expected = [
        (date(2023, month, 1), state, 1) for month, state in enumerate("aacc", 1)
    ]
    assert_rows_equal(totals_by_month(spans_df, ["state"], keys=lit(1)), expected)
