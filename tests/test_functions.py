"""Tests for the column builders and their equivalent SQL UDFs."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, struct

from docketry.functions import deadlines, links, periods, text
from docketry.functions.periods import Period, timestamp_ntz_literal
from docketry.functions.routines import register_sql_udfs
from tests.support import assert_rows_equal, at, make_df


def evaluate_column(spark, data_type, values, column):
    return [
        row[0]
        for row in make_df(spark, f"value {data_type}", [(value,) for value in values])
        .select(column)
        .collect()
    ]


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    values = [None, "", "   ", "\t", "\u00a0", " x "]
    assert evaluate_column(spark, "string", values, text.is_blank("value")) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_fold_case_normalizes_only_case_and_trailing_spaces(spark):
    values = ["Ёлка ab  ", " елка", "елка\t", None]
    assert evaluate_column(spark, "string", values, text.fold_case("value")) == [
        "ЁЛКА AB",
        " ЕЛКА",
        "ЕЛКА\t",
        None,
    ]


def test_markup_is_escaped_once(spark):
    escaped = evaluate_column(
        spark, "string", ['<a> & "b"\r\n&lt;'], text.escape_markup("value")
    )
    assert escaped == ['&lt;a&gt; &amp; "b"&#x0D;\n&amp;lt;']


def test_recode_uses_default_for_unknown_and_null_codes(spark):
    assert evaluate_column(
        spark, "string", ["1", "1 ", None], text.recode("value", {"1": "one"}, "?")
    ) == ["one", "?", "?"]


def test_path_functions_preserve_empty_segments(spark):
    values = ["a", "a|b|c", "|a||"]
    assert evaluate_column(spark, "string", values, text.path_depth("value")) == [
        1,
        3,
        4,
    ]
    assert evaluate_column(
        spark, "string", values, text.path_prefix("value", lit(2))
    ) == ["a", "a|b", "|a"]


def test_month_arithmetic_crosses_year_boundaries():
    assert periods.month_start(date(2024, 1, 31), -1) == date(2023, 12, 1)
    assert periods.month_starts(date(2023, 12, 9), date(2024, 1, 2)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    assert Period.of_months(date(2024, 2, 9), date(2024, 2, 9)).end == at(
        "2024-02-29 23:59:59.997"
    )


def test_period_bounds_are_inclusive(spark):
    timestamps = [
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-01-31 23:59:59.997",
        "2024-01-31 23:59:59.997001",
    ]
    is_in_period = Period.of_days(date(2024, 1, 1), date(2024, 1, 31)).covers("value")
    assert evaluate_column(
        spark, "timestamp_ntz", map(at, timestamps), is_in_period
    ) == [False, True, True, False]


def test_in_months_supports_non_consecutive_months(spark):
    timestamps = [
        "2023-01-31 23:59:59.997",
        "2023-01-31 23:59:59.998",
        "2023-02-10",
        "2023-03-01",
    ]
    is_in_months = periods.in_months("value", [date(2023, 1, 1), date(2023, 3, 1)])
    assert evaluate_column(
        spark, "timestamp_ntz", map(at, timestamps), is_in_months
    ) == [True, False, False, True]


def test_elapsed_units_ignores_dst_and_truncates(spark):
    elapsed_ms = periods.elapsed_units(
        timestamp_ntz_literal(at("2023-03-12 01:00")),
        col("value"),
        timedelta(milliseconds=1),
    )
    timestamps = [at("2023-03-12 02:30"), at("2023-03-12 04:00:00.001999")]
    assert evaluate_column(spark, "timestamp_ntz", timestamps, elapsed_ms) == [
        5_400_000,
        10_800_001,
    ]


def test_dotted_dates_round_trip(spark):
    assert evaluate_column(
        spark, "date", [date(2024, 2, 9)], periods.format_dotted_date("value")
    ) == ["09.02.2024"]
    assert evaluate_column(
        spark, "string", ["09.02.2024"], periods.parse_dotted_date("value")
    ) == [date(2024, 2, 9)]
    assert evaluate_column(spark, "int", [2023], deadlines.year_label("value")) == [
        "01.01.2023 - 31.12.2023"
    ]


@pytest.mark.parametrize(
    ("confirmed", "expected"),
    [
        (None, (deadlines.UNCONFIRMED, "1")),
        (at("1900-01-01"), (deadlines.UNCONFIRMED, "1")),
        (at("1900-01-01 00:00:01"), (deadlines.ON_TIME, None)),
        (at("2024-01-25 23:59:59.999999"), (deadlines.ON_TIME, None)),
        (at("2024-01-26"), (deadlines.LATE, "1")),
    ],
)
def test_deadline_violation_type_and_severity(spark, confirmed, expected):
    violation = deadlines.violation_type(
        deadlines.confirmed_at("value"), deadlines.yearly_deadline(lit(2023))
    )
    outcome = struct(violation, deadlines.severity(violation))
    assert evaluate_column(spark, "timestamp_ntz", [confirmed], outcome) == [expected]


def test_sql_link_udfs_match_column_builders(spark):
    register_sql_udfs(spark)
    schema = (
        "server_name string, dbreplicaid string, universalid string, caption string"
    )
    df = make_df(
        spark,
        schema,
        [("s", "R", "U", "a & b"), ("", "R", "U", None), ("s", None, "U", "c")],
    )
    expected = [
        ("Notes://s/R/0/U", '<A HRef="Notes://s/R/0/U">a & b</A>'),
        ("Notes:///R/0/U", None),
        (None, None),
    ]
    link_args = ", ".join(links.LINK_COLUMNS)
    assert_rows_equal(
        df.selectExpr(
            f"document_url({link_args})", f"document_anchor({link_args}, caption)"
        ),
        expected,
    )
    assert_rows_equal(
        df.select(links.document_url(), links.document_anchor("caption")), expected
    )


def test_sql_month_bound_udfs_match_column_builders(spark):
    register_sql_udfs(spark)
    df = make_df(
        spark,
        "day timestamp_ntz",
        [(at("2024-03-31 09:00"),), (at("2024-01-01"),), (None,)],
    )
    expected = [
        (at("2024-02-01"), at("2024-02-29 23:59:59.997")),
        (at("2023-12-01"), at("2023-12-31 23:59:59.997")),
        (None, None),
    ]
    assert_rows_equal(
        df.selectExpr("previous_month_start(day)", "previous_month_end(day)"), expected
    )
    assert_rows_equal(
        df.select(
            periods.previous_month_start("day"), periods.previous_month_end("day")
        ),
        expected,
    )
