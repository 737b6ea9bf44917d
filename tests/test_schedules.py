"""Tests for scheduled runs: default run time, rules files, and report requests. All requests are synthetic."""

import json
from datetime import date, datetime

import pytest

from docketry import cli, jobs
from docketry.plans.equipment.inventory import InventoryRules, UnitType
from docketry.plans.publishing.reports import ReportRules
from tests.support import at, collect_row_counts


def test_cli_defaults_as_of_to_now_and_loads_rules_file(tmp_path):
    inventory_config = {
        "owner": "Север",
        "unit_types": [{"label": "Gate", "column": "gates", "category": "gate"}],
    }
    (tmp_path / "rules.json").write_text(
        json.dumps({"equipment_inventory_report": inventory_config})
    )
    start_time = datetime.now()
    options = cli.build_parser().parse_args(
        ["report_run_publish", "extracts", "--rules", f"{tmp_path}/rules.json"]
    )
    assert start_time <= options.as_of <= datetime.now()
    expected_rules = InventoryRules("Север", (UnitType("Gate", "gates", "gate"),))
    assert options.rules == ReportRules(equipment_inventory_report=expected_rules)


def test_publishes_valid_requests_idempotently_and_records_rejection_reasons(
    spark, awkward, tmp_path
):
    cases = [
        ({"report": "equipment_inventory_report", "rules": {"owner": "Север"}}, None),
        (
            {
                "report": "access_update_report",
                "first_day": "01.03.2023",
                "last_day": "12.03.2023",
            },
            None,
        ),
        ({"report": "weather_report"}, "weather_report"),
        (
            {"report": "equipment_inventory_report", "rules": {"colour": "red"}},
            "colour",
        ),
        (
            {
                "report": "specialist_productivity_report",
                "rules": {"document_types": "one"},
            },
            "not of type list",
        ),
        (
            {"report": "equipment_inventory_report", "last_day": "01.01.2024"},
            "does not take",
        ),
        (
            {
                "report": "access_update_report",
                "first_day": "02.01.2024",
                "last_day": "01.01.2024",
            },
            "no period",
        ),
        (
            {"report": "reserve_deadline_report", "reporting_day": "31.02.2023"},
            "not a day",
        ),
        (
            {"report": "reserve_deadline_report", "reporting_day": "30.06.2023"},
            "not the end",
        ),
    ]
    requests_path = tmp_path / "requests.jsonl"
    output_dir = tmp_path / "out"
    requests_path.write_text(
        "\n".join(
            json.dumps({"request_no": n, **request})
            for n, (request, _) in enumerate(cases)
        )
    )

    def run(**options):
        return sorted(
            jobs.publish_requested_reports(
                spark, awkward, requests=str(requests_path), **options
            ).collect()
        )

    first_run = run(output=str(output_dir))
    for row, (_, expected_reason) in zip(first_run, cases, strict=True):
        assert row.published == (expected_reason is None) == (row.reason is None)
        assert row.published or expected_reason in row.reason
    assert (date.today() - first_run[0].run_date).days <= 1 and first_run[
        1
    ].period_end == date(2023, 3, 12)
    published_df = spark.read.parquet(
        f"{output_dir}/reports/run_date={first_run[0].run_date}/request_no=0"
    )
    assert collect_row_counts(published_df) == collect_row_counts(
        jobs.equipment_inventory_report(spark, awkward, rules=InventoryRules("Север"))
    )

    paths_before_rerun = set(output_dir.rglob("*"))
    assert (
        run(output=str(output_dir), as_of=at(str(first_run[0].run_date))) == first_run
    )
    assert set(output_dir.rglob("*")) == paths_before_rerun


def test_rejects_duplicate_request_numbers(spark, empty, tmp_path):
    (tmp_path / "requests.jsonl").write_text('{"request_no": 1}\n{"request_no": 1}')
    with pytest.raises(ValueError, match="of its own"):
        jobs.publish_requested_reports(
            spark, empty, requests=f"{tmp_path}/requests.jsonl"
        )
