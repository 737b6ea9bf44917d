"""Tests for job output directories and recovery from interrupted runs."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce, col, isnull, lit, month

from docketry import cli, jobs
from docketry.plans.access import analysis
from docketry.plans.equipment.current import CurrentEquipment
from docketry.plans.equipment.inventory import InventoryRules, read_owner_inventory
from docketry.plans.publishing import run
from docketry.plans.status_log.load import EventLogStore
from docketry.sources import sinks
from docketry.sources.catalog import read_source
from docketry.sources.period_table import PeriodTable
from docketry.sources.schemas import SCHEMAS, SchemaMismatch
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    get_executed_plan,
    collect_row_counts,
    settings,
    stopping,
)


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob("*.parquet")
        if path.is_file()
    }


def make_nth_call_predicate(n: int):
    call_counter = count(1)
    return lambda *_: next(call_counter) == n


def test_publish_reruns_only_incomplete_reports_and_preserves_other_run_dates(
    spark, awkward, tmp_path
):
    jobs.report_run_publish(
        spark, awkward, output=str(tmp_path), as_of=at("2023-04-03")
    )

    def should_fail(_spark, _source, target):
        return "/reserve_deadline_report/" in target or target.endswith(
            "report=access_update_report"
        )

    with stopping(sinks, "move", should_fail), pytest.raises(Stopped):
        jobs.report_run_publish(spark, awkward, output=str(tmp_path))
    assert not (tmp_path / "reserve_deadline_report/run_date=2024-02-15").exists()
    assert run.read_run_log(spark, str(tmp_path)).count() == 6

    mtimes_before = get_parquet_mtimes(tmp_path)
    assert_matches_sql(
        jobs.report_run_publish(spark, awkward, output=str(tmp_path)),
        "report_run_publish",
        awkward,
    )
    mtimes_after = get_parquet_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    updated_dirs = {
        path.relative_to(tmp_path).parts[0]
        for path in mtimes_after.keys() - mtimes_before
    }
    assert updated_dirs == {"reserve_deadline_report", "staging", "run_log"}

    assert_matches_sql(
        jobs.report_run_publish(spark, awkward, output=str(tmp_path)),
        "report_run_publish",
        awkward,
    )
    assert get_parquet_mtimes(tmp_path) == mtimes_after


@pytest.mark.parametrize(
    "job", [jobs.report_run_publish, jobs.source_validation_quarantine]
)
def test_writes_nothing_on_schema_mismatch(spark, awkward, tmp_path, job):
    sources = {name: read_source(spark, awkward, name) for name in SCHEMAS}
    sources["equipment"] = sources["equipment"].drop("unit")
    with pytest.raises(SchemaMismatch):
        job(spark, sources, output=str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "name",
    ["access_update_backfill", "productivity_backfill", "reserve_deadline_backfill"],
)
def test_backfill_resumes_without_rewriting_completed_periods(
    spark, awkward, tmp_path, name
):
    backfill = getattr(jobs, name)
    with stopping(sinks, "move", make_nth_call_predicate(3)), pytest.raises(Stopped):
        backfill(spark, awkward, output=str(tmp_path))
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert len({path.parent for path in mtimes_before}) == 2
    assert_matches_sql(backfill(spark, awkward, output=str(tmp_path)), name, awkward)
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()


def test_higher_revision_replaces_only_rebuilt_months(spark, awkward, empty, tmp_path):
    since = date(2024, 1, 1)
    initial_rows = collect_row_counts(
        jobs.access_update_backfill(spark, awkward, output=str(tmp_path))
    )
    rebuilt_rows = collect_row_counts(
        jobs.access_update_backfill(
            spark, empty, output=str(tmp_path), since=since, revision=2
        )
    )
    assert [row[-1] for row in rebuilt_rows.elements()] == [0, 0]
    unchanged_rows = {
        row: row_count for row, row_count in initial_rows.items() if row[0] < since
    }
    assert collect_row_counts(
        PeriodTable(spark, str(tmp_path), "report_month").read()
    ) == {**unchanged_rows, **rebuilt_rows}


@pytest.mark.parametrize(
    "name", ["status_log_incremental_load", "equipment_current_upsert"]
)
def test_load_resumes_with_different_batch_count_after_failed_progress_commit(
    spark, awkward, tmp_path, name
):
    load = getattr(jobs, name)
    with stopping(
        sinks, "move", lambda *args: args[-1].endswith("progress/batch=1")
    ), pytest.raises(Stopped):
        load(spark, awkward, output=str(tmp_path), batches=4)
    assert_matches_sql(
        load(spark, awkward, output=str(tmp_path), batches=2), name, awkward
    )
    assert_matches_sql(
        load(spark, awkward, output=str(tmp_path), batches=1), name, awkward
    )


def test_load_resumes_after_partially_written_batch(spark, awkward, tmp_path):
    with stopping(
        sinks, "move", lambda *args: "event_month=2023-03-01" in args[-1]
    ), pytest.raises(Stopped):
        jobs.status_log_incremental_load(spark, awkward, output=str(tmp_path))
    resumed_df = jobs.status_log_incremental_load(spark, awkward, output=str(tmp_path))
    assert_matches_sql(resumed_df, "status_log_incremental_load", awkward)


def test_event_log_merge_preserves_other_partitions_and_quarantines_once(
    spark, awkward, tmp_path
):
    events_df = read_source(spark, awkward, "status_event")
    is_late = coalesce(
        (month("server_time_at_create") == 3) & (col("id") % 2 == 0), lit(False)
    )
    store = EventLogStore(spark, str(tmp_path))
    store.merge(events_df.filter(~is_late))
    mtimes_before = get_parquet_mtimes(tmp_path / "events")
    store.merge(events_df)
    mtimes_after = get_parquet_mtimes(tmp_path / "events")
    assert mtimes_before.items() <= mtimes_after.items()
    assert {
        path.parents[1].name[-6:] for path in mtimes_after.keys() - mtimes_before
    } == {"-03-01"}
    has_null_time = isnull("server_time_at_create")
    assert collect_row_counts(store.read().drop("event_month")) == collect_row_counts(
        events_df.filter(~has_null_time).distinct()
    )
    assert collect_row_counts(store.quarantine.read()) == collect_row_counts(
        events_df.filter(has_null_time).distinct()
    )


def test_equipment_merge_handles_out_of_order_and_duplicate_batches(
    spark, awkward, tmp_path
):
    versions_df = read_source(spark, awkward, "equipment")
    table = CurrentEquipment(spark, str(tmp_path))
    for batch_id in (2, 0, 2, 1):
        table.merge(versions_df.filter(col("id") % 3 == batch_id))
    assert_matches_sql(table.read(), "equipment_current_upsert", awkward)
    assert collect_row_counts(table.quarantine.read()) == collect_row_counts(
        versions_df.filter("coalesce(trim(inventory_number), '') = ''")
    )


def test_every_source_row_is_either_accepted_or_quarantined(spark, awkward, tmp_path):
    violations_df = jobs.source_validation_quarantine(
        spark, awkward, output=str(tmp_path)
    )
    for name in (
        "resource_card",
        "legal_entity",
        "filing",
        "org_structure",
        "approval",
        "equipment",
    ):
        accepted_df, rejected_df = (
            read_source(spark, tmp_path / subdir, name)
            for subdir in ("accepted", "quarantine")
        )
        assert collect_row_counts(accepted_df) + collect_row_counts(
            rejected_df
        ) == collect_row_counts(read_source(spark, awkward, name))
        assert (
            collect_row_counts(rejected_df, "id").keys()
            == collect_row_counts(
                violations_df.filter(col("source_table") == name), "id"
            ).keys()
        )


def test_read_owner_inventory_uses_partition_pruning(spark, awkward, tmp_path):
    jobs.equipment_inventory_all_owners(spark, awkward, output=f"{tmp_path}/owners")
    for owner in ("Орвенталь", "", "д" * 300):
        owner_df = read_owner_inventory(spark.read.parquet(f"{tmp_path}/owners"), owner)
        assert collect_row_counts(owner_df) == collect_row_counts(
            jobs.equipment_inventory_report(spark, awkward, rules=InventoryRules(owner))
        )
        assert "PartitionFilters: [isnotnull(owner_bucket" in get_executed_plan(
            owner_df
        )


def test_editor_crosstab_has_one_column_per_kind(spark, sample, tmp_path):
    result_df = jobs.access_update_editor_crosstab(
        spark, sample, output=f"{tmp_path}/wide"
    )
    rows_by_editor = {
        row[0]: row.asDict() for row in spark.read.parquet(f"{tmp_path}/wide").collect()
    }
    for editor, cells, updates in result_df.collect():
        assert rows_by_editor[editor] == {
            "user_name_creator_fio": editor,
            **cells,
            "updates": updates,
        }


def test_crosstab_exceeding_column_limit_splits_into_multiple_tables(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(analysis, "KINDS_PER_TABLE", 4)
    with settings(spark, {"spark.sql.pivotMaxValues": 4}):
        result_df = jobs.access_update_editor_crosstab(
            spark, awkward, output=f"{tmp_path}/wide"
        )
    assert_matches_sql(result_df, "access_update_editor_crosstab", awkward)
    tables = [
        {row[0]: row[1:-1] for row in spark.read.parquet(str(p)).collect()}
        for p in sorted(tmp_path.iterdir())
    ]
    assert len(tables) > 1
    for editor, cells, _ in result_df.collect():
        assert [cell for table in tables for cell in table[editor]] == [
            cells[kind] for kind in sorted(cells)
        ]


def test_cli_runs_job_with_options(spark, sample, tmp_path):
    options = [
        "--as-of",
        "2023-07-04",
        "--since",
        "2023-05-01",
        "--output",
        f"{tmp_path}/table",
    ]
    cli.main(
        ["productivity_backfill", sample, *options, "--result", f"{tmp_path}/result"]
    )
    expected_months = {(date(2023, 5, 1),), (date(2023, 6, 1),)}
    assert (
        collect_row_counts(
            spark.read.parquet(f"{tmp_path}/result"), "report_month"
        ).keys()
        == expected_months
    )
    assert (tmp_path / "table/report_month=2023-06-01/revision=1").is_dir()


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in jobs.__all__)
