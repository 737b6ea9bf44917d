"""Tests that the models outperform simple baselines on held-out rows without data leakage."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr

from docketry import jobs
from docketry.sources.catalog import read_source
from docketry.sources.schemas import SCHEMAS
from tests.support import assert_rows_equal, connect_duckdb, collect_row_counts, source

MISSED_DEADLINE_SQL = "coalesce(nullif(statconfirmdate, TIMESTAMP '1900-01-01')::DATE > period_date::DATE + 25, true)"
DURATION_SQL = """if(statconfirmdate >= created AND statconfirmdate <> TIMESTAMP '1900-01-01',
                 (epoch_us(statconfirmdate) - epoch_us(created)) // 1000000, NULL)"""

# Model name -> (prediction column, prediction upper bound, SQL for the expected non-prediction columns).
MODELS = {
    "late_filing_risk": (
        "risk",
        1,
        f"SELECT id, {MISSED_DEADLINE_SQL} AS missed FROM filing WHERE period_date >= '2023-12-31'",
    ),
    "approval_duration_estimates": (
        "predicted_s",
        1e12,
        f"SELECT id, {DURATION_SQL} AS actual_s FROM approval WHERE created >= '2023-12-01'",
    ),
    "equipment_category_suggestions": (
        "confidence",
        1,
        """SELECT id, coalesce(trim(category, ' ') <> '', false) AS held_out FROM equipment
           WHERE last_version = 1 AND (held_out AND modified < '2023-10-01') IS NOT TRUE""",
    ),
    "visa_workload_forecast": (
        "forecast",
        1e6,
        """SELECT author_ln_edit, today::DATE AS forecast_day,
                  count(DISTINCT id) FILTER (created::DATE = today) AS actual
           FROM visa, generate_series(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY) AS days (today)
           WHERE currentlevel = 1 AND author_ln_edit IS NOT NULL
           GROUP BY author_ln_edit, today HAVING min(created) < '2024-01-01'""",
    ),
}


def query_single_row(source_dir: str, result_df, query: str) -> tuple:
    """Run a single-row DuckDB query over the extracts, with ``result_df`` registered as ``result``."""
    with connect_duckdb(source_dir) as connection:
        connection.register("result", result_df.toArrow())
        return connection.sql(query).fetchall()[0]


def with_modified_source(spark, source_dir: str, table_name: str, transform) -> dict:
    sources = {table: f"{source_dir}/{table}.parquet" for table in SCHEMAS}
    return {
        **sources,
        table_name: transform(read_source(spark, source_dir, table_name)),
    }


@pytest.mark.parametrize("name", MODELS)
@pytest.mark.parametrize("extracts", ["sample", "awkward", "empty"])
def test_each_scored_row_has_one_valid_prediction(spark, request, extracts, name):
    source_dir = request.getfixturevalue(extracts)
    prediction_col, upper_bound, query = MODELS[name]
    result_df = getattr(jobs, name)(spark, source_dir)
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(query)
        assert_rows_equal(result_df.select(*expected.columns), expected.fetchall())
    assert all(
        math.isfinite(value) and 0 <= value <= upper_bound
        for (value,) in collect_row_counts(result_df, prediction_col)
    )


def test_models_return_defaults_without_training_data(spark, sample):
    early_cutoff = date(1800, 1, 1)
    assert collect_row_counts(
        jobs.late_filing_risk(spark, sample, cutoff=early_cutoff), "risk"
    ).keys() == {(0.5,)}
    assert collect_row_counts(
        jobs.approval_duration_estimates(spark, sample, cutoff=early_cutoff),
        "predicted_s",
    ).keys() == {(None,)}
    suggestions_df = jobs.equipment_category_suggestions(
        spark, sample, cutoff=early_cutoff
    )
    assert collect_row_counts(
        suggestions_df, "suggested_category", "confidence"
    ).keys() == {(None, None)}


def test_late_filing_risk_handles_single_class_training_data(spark):
    filings_df = source(
        spark, "filing", {"period_date": "2022-12-31"}, {"period_date": "2023-12-31"}
    )
    assert_rows_equal(
        jobs.late_filing_risk(spark, {"filing": filings_df}), [(2, True, 2 / 3)]
    )


def test_late_filing_risk_meets_auc_threshold_and_beats_baseline_brier_score(
    spark, large_sample
):
    auc, brier_score, baseline_brier_score = query_single_row(
        large_sample,
        jobs.late_filing_risk(spark, large_sample),
        f"""SELECT (SELECT avg((sign(a.risk - b.risk) + 1) / 2)
                    FROM result AS a, result AS b WHERE a.missed AND NOT b.missed),
                   avg((risk - missed::INT) ** 2), avg((rate - missed::INT) ** 2)
            FROM result, (SELECT avg({MISSED_DEADLINE_SQL}::INT) AS rate FROM filing WHERE period_date < '2023-12-31')""",
    )
    assert auc >= 0.7
    assert brier_score < baseline_brier_score


def test_category_suggestions_meet_holdout_accuracy_threshold(spark, large_sample):
    score_sql = "SELECT avg((suggested_category = category)::INT) FROM result JOIN equipment USING (id) WHERE held_out"
    assert (
        query_single_row(
            large_sample,
            jobs.equipment_category_suggestions(spark, large_sample),
            score_sql,
        )[0]
        >= 0.8
    )


def test_duration_estimates_beat_global_median_baseline(spark, large_sample):
    score_sql = f"""SELECT avg(abs(predicted_s - actual_s)) / avg(abs(usual - actual_s))
                    FROM result, (SELECT median({DURATION_SQL}) AS usual FROM approval
                                  WHERE statconfirmdate < '2023-12-01')"""
    assert (
        query_single_row(
            large_sample,
            jobs.approval_duration_estimates(spark, large_sample),
            score_sql,
        )[0]
        <= 0.8
    )


def test_forecast_beats_per_signer_yearly_mean_baseline(spark, large_sample):
    score_sql = """SELECT avg((forecast - actual) ** 2) / avg((coalesce(usual, 0) - actual) ** 2) FROM result
                   LEFT JOIN (SELECT author_ln_edit, count(DISTINCT id) / 365 AS usual FROM visa
                              WHERE currentlevel = 1 AND year(created) = 2023 GROUP BY ALL) USING (author_ln_edit)"""
    assert (
        query_single_row(
            large_sample, jobs.visa_workload_forecast(spark, large_sample), score_sql
        )[0]
        <= 0.9
    )


@pytest.mark.parametrize(
    ("name", "table", "column", "scrambled"),
    [
        (
            "late_filing_risk",
            "filing",
            "statconfirmdate",
            "if(period_date >= '2023-12-31', NULL, statconfirmdate)",
        ),
        (
            "approval_duration_estimates",
            "approval",
            "statconfirmdate",
            "if(created >= '2023-12-01', created, statconfirmdate)",
        ),
        (
            "equipment_category_suggestions",
            "equipment",
            "category",
            "if(modified < '2023-10-01', category, 'other')",
        ),
        (
            "visa_workload_forecast",
            "visa",
            "currentlevel",
            "if(created >= '2024-01-01', 1, currentlevel)",
        ),
    ],
)
def test_labels_of_scored_rows_do_not_leak_into_predictions(
    spark, sample, name, table, column, scrambled
):
    job = getattr(jobs, name)
    label_cols = ["missed", "actual_s", "held_out", "actual"]
    sources = with_modified_source(
        spark, sample, table, lambda df: df.withColumn(column, expr(scrambled))
    )
    assert_rows_equal(
        job(spark, sources).drop(*label_cols),
        job(spark, sample).drop(*label_cols).collect(),
    )


def test_flags_reactivation_spike_but_not_backlog_or_bot_activity(spark):
    # Synthetic baseline: "clerk" and "padder" update one card a day; "robot" reactivates the same card repeatedly.
    days = [date(2023, 5, 1) + timedelta(days=offset) for offset in range(40)]
    spike_day = days[30]
    activations = [
        (editor, f"{editor} {day}", day, 9)
        for editor in ("clerk", "padder")
        for day in days
    ]
    activations += [
        ("robot", "feed", day, hour)
        for day in days
        for hour in range(5 + 15 * (day == spike_day))
    ]
    activations += [
        ("clerk", f"backlog {hour}", spike_day, hour) for hour in range(10, 20)
    ]
    activations += [("padder", f"padder {day}", spike_day, 17) for day in days[25:31]]
    events = (
        {
            "user_name_creator_fio": editor,
            "parentdocunids": card,
            "server_time_at_create": f"{day} {hour:02}:00",
        }
        for editor, card, day, hour in activations
    )
    sources = {
        "status_event": source(spark, "status_event", *events, statuscode=20),
        "resource_card": source(
            spark, "resource_card", *({"unid": card} for _, card, _, _ in activations)
        ),
    }
    flagged_df = jobs.unusual_editor_activity(spark, sources).filter("flagged")
    assert_rows_equal(
        flagged_df.select("user_name_creator_fio", "activity_day", "reactivations"),
        [("padder", spike_day, 6)],
    )


@pytest.mark.parametrize("extracts", ["sample", "awkward", "empty"])
def test_days_with_reactivations_have_finite_scores(spark, request, extracts):
    rows = jobs.unusual_editor_activity(
        spark, request.getfixturevalue(extracts)
    ).collect()
    assert all(
        0 < row.cards <= row.reactivations <= row.activations
        and math.isfinite(row.score)
        for row in rows
    )
