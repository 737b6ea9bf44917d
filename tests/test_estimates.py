"""Tests that sketches and samples stay within their stated error bounds of the exact results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, to_date, when

from docketry import jobs
from docketry.plans.approvals.signers import estimate_projects, project_sketches
from docketry.sources.catalog import read_source
from tests.support import connect_duckdb, collect_row_counts, source


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def extracts(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_values(source_dir: str, query: str) -> dict:
    """Run a DuckDB query and return its last column keyed by the remaining columns."""
    with connect_duckdb(source_dir) as connection:
        return {row[:-1]: row[-1] for row in connection.sql(query).fetchall()}


SIGNED_PROJECTS_SQL = """
    SELECT author_ln_edit, date_trunc('month', created)::DATE AS first_day, count(DISTINCT mostparentdocunid)
    FROM visa WHERE created IS NOT NULL AND author_ln_edit IS NOT NULL AND mostparentdocunid IS NOT NULL
    GROUP BY CUBE (author_ln_edit, first_day) HAVING count(*) > 0"""


def assert_close_counts(result_df, exact_counts):
    estimates = result_df.collect()
    assert sorted(map(repr, (row[:2] for row in estimates))) == sorted(
        map(repr, exact_counts)
    )
    errors = [
        (abs(row.projects - exact_counts[row[:2]]), exact_counts[row[:2]])
        for row in estimates
    ]
    assert all(error <= max(0.15 * exact, 5) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.99 * len(
        errors
    )


def test_signed_project_estimates_are_within_tolerance(spark, extracts):
    assert_close_counts(
        jobs.approx_signed_projects(spark, extracts),
        query_exact_values(extracts, SIGNED_PROJECTS_SQL),
    )


def test_merges_sketches_from_overlapping_runs(spark, sample):
    visas_df = read_source(spark, sample, "visa")
    sketches_df = project_sketches(visas_df.filter("id % 3 > 0")).union(
        project_sketches(visas_df.filter("id % 3 < 2"))
    )
    assert_close_counts(
        estimate_projects(sketches_df), query_exact_values(sample, SIGNED_PROJECTS_SQL)
    )


def test_visa_wait_quantiles_are_within_rank_error(spark, extracts):
    waits_by_group = query_exact_values(
        extracts,
        """SELECT type_project, currentlevel, list_sort(list((epoch_us(v.created) - epoch_us(a.created)) // 1000000))
           FROM (SELECT DISTINCT * FROM visa) AS v JOIN approval AS a ON unid = mostparentdocunid
           WHERE v.created >= a.created GROUP BY 1, 2""",
    )
    result = jobs.approx_visa_wait_quantiles(spark, extracts).collect()
    assert len(result) == len(waits_by_group)
    for row in result:
        waits = waits_by_group[row[:2]]
        assert row.waits == len(waits)
        assert row.p50_s <= row.p90_s <= row.p99_s
        for quantile, estimate in (
            (0.5, row.p50_s),
            (0.9, row.p90_s),
            (0.99, row.p99_s),
        ):
            min_rank = max(1, math.floor((quantile - 0.005) * len(waits)))
            max_rank = min(len(waits), math.ceil((quantile + 0.005) * len(waits)))
            assert waits[min_rank - 1] <= estimate <= waits[max_rank - 1]


def assert_heavy_hitters(result_df, exact_counts):
    monthly_totals = defaultdict(int)
    for (month, _), count in exact_counts.items():
        monthly_totals[month] += count
    rows = result_df.collect()
    assert len({row[:2] for row in rows}) == len(rows)
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * monthly_totals[key[0]]
    } <= {row[:2] for row in rows}
    for row in rows:
        assert row.month_rows == monthly_totals[row.event_month]
        assert (
            exact_counts[row[:2]]
            >= 0.005 * row.month_rows
            >= abs(row.estimated_rows - exact_counts[row[:2]])
        )


def test_busiest_documents_finds_heavy_hitters(spark, extracts):
    exact_sql = """SELECT date_trunc('month', server_time_at_create)::DATE AS first_day, parentdocunids, count(*)
                   FROM status_event WHERE parentdocunids IS NOT NULL AND first_day IS NOT NULL GROUP BY ALL"""
    assert_heavy_hitters(
        jobs.approx_busiest_documents(spark, extracts),
        query_exact_values(extracts, exact_sql),
    )


def test_busiest_documents_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    document_id = (
        when(bucket < 300, floor(bucket / 10))
        .when(bucket < 500, floor(bucket / 4))
        .otherwise(col("id"))
    )
    event_time = lit("2024-01-01").cast("timestamp_ntz")
    events_df = spark.range(200_000).withColumns(
        {
            "parentdocunids": document_id.cast("string"),
            "server_time_at_create": event_time,
        }
    )
    counts = events_df.groupBy(to_date(event_time), "parentdocunids").count().collect()
    sources = {
        "status_event": events_df.unionByName(
            source(spark, "status_event"), allowMissingColumns=True
        )
    }
    assert_heavy_hitters(
        jobs.approx_busiest_documents(spark, sources),
        {row[:2]: row[2] for row in counts},
    )


def test_audit_sample_covers_all_strata_and_is_unbiased(spark, extracts):
    ids_by_stratum = query_exact_values(
        extracts,
        """SELECT author_ln_edit, date_trunc('month', created)::DATE, list(DISTINCT id ORDER BY id)
           FROM visa WHERE currentlevel = 1 AND author_ln_edit IS NOT NULL AND created IS NOT NULL GROUP BY 1, 2""",
    )
    samples = defaultdict(list)
    for row in jobs.visa_audit_sample(spark, extracts).collect():
        samples[row[:2]].append(row)
    assert samples.keys() == ids_by_stratum.keys()

    deviation = variance = 0.0
    for stratum, ids in ids_by_stratum.items():
        sample_size, sampled_ids = min(5, len(ids)), {
            row.visa_id for row in samples[stratum]
        }
        assert sorted((row.draw_no, row.population) for row in samples[stratum]) == [
            (n + 1, len(ids)) for n in range(sample_size)
        ]
        assert len(sampled_ids & set(ids)) == sample_size
        lower_half = set(ids[: len(ids) // 2])
        fraction = len(lower_half) / len(ids)
        deviation += len(sampled_ids & lower_half) - sample_size * fraction
        variance += (
            sample_size
            * fraction
            * (1 - fraction)
            * (len(ids) - sample_size)
            / max(1, len(ids) - 1)
        )
    assert abs(deviation) <= 4 * math.sqrt(variance)


def test_audit_sample_changes_with_seed(spark, sample):
    assert collect_row_counts(
        jobs.visa_audit_sample(spark, sample, seed=1)
    ) != collect_row_counts(jobs.visa_audit_sample(spark, sample))
