"""Tests that salted joins, sliced windows and row numbering are deterministic under stage retries."""

import pytest

from docketry import jobs
from tests.support import NO_BROADCAST, assert_matches_sql, losing_shuffles, settings


@pytest.mark.parametrize(
    "name",
    [
        "status_event_register",
        "specialist_productivity_report",
        "access_update_backfill",
    ],
)
def test_job_matches_sql_after_shuffle_output_loss(spark, sample, full_probe, name):
    with settings(spark, NO_BROADCAST), losing_shuffles(spark):
        assert_matches_sql(getattr(jobs, name)(spark, sample), name, sample)
