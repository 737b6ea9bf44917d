"""Tests for Parquet predicate pushdown, column pruning and pre-shuffle limits in physical plans."""

import re

import pytest

from docketry import jobs
from tests.support import get_executed_plan, settings


def get_table_scans(spark, job, source_dir: str, table: str) -> list[str]:
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = get_executed_plan(job(spark, source_dir))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]
    assert scans
    return scans


@pytest.mark.parametrize(
    ("job", "table", "filters"),
    [
        (
            jobs.access_update_restatement,
            "status_event",
            ["GreaterThanOrEqual(server_time_at_create", "In(statuscode"],
        ),
        (
            jobs.equipment_inventory_crosstab,
            "equipment",
            ["EqualTo(enterprise_owner_unit", "In(category"],
        ),
        (
            jobs.repeat_violators,
            "filing",
            ["GreaterThanOrEqual(period_date", "EqualTo(type_project"],
        ),
        (
            jobs.stage_confirmed_approvals,
            "approval",
            ["LessThanOrEqual(statconfirmdate", "In(type_project"],
        ),
    ],
)
def test_filters_are_pushed_down(spark, sample, job, table, filters):
    for scan in get_table_scans(spark, job, sample, table):
        assert all(
            predicate in scan.partition("PushedFilters")[2] for predicate in filters
        )


@pytest.mark.parametrize(
    "job",
    [
        jobs.visa_count_once_totals,
        jobs.approval_signer_lists,
        jobs.productivity_by_org_path,
    ],
)
def test_visa_deduplication_prunes_comment_column(spark, sample, job):
    assert not any(
        "comment_text" in scan for scan in get_table_scans(spark, job, sample, "visa")
    )


def test_audit_sample_applies_group_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_executed_plan(jobs.visa_audit_sample(spark, sample)),
    )
