"""Tests for streaming tables under failures, restarts and late-arriving data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from docketry import jobs
from docketry.sources import batch_tables, sinks
from docketry.sources.schemas import SCHEMAS
from docketry.streaming.arrivals import read_folder_stream
from docketry.streaming.status_log import CurrentStatus
from tests.support import assert_matches_sql, assert_rows_equal, at, source, stopping

# Maps each job to its streaming sources and the table whose commit the injected failure interrupts.
LIVE_JOBS = {
    "stream_daily_status_counts": (["status_event"], "counts"),
    "stream_current_status": (["status_event"], "documents"),
    "stream_editor_sessions": (["status_event"], "sessions"),
    "stream_access_updates": (["status_event"], "lines"),
    "stream_signer_productivity": (["visa", "approval"], "counts"),
    "stream_unsigned_approvals": (["approval", "visa"], "alerts"),
    "stream_deadline_board": (["filing"], "board"),
    "stream_inventory_counts": (["equipment"], "counts"),
}


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_stream_recovers_from_mid_batch_failure_without_loss_or_duplicates(
    spark, awkward, tmp_path, name
):
    streaming_sources, failing_table = LIVE_JOBS[name]
    sources = {
        table: f"{tmp_path if table in streaming_sources else awkward}/{table}.parquet"
        for table in SCHEMAS
    }

    def write_input_half(offset: int) -> None:
        for table in streaming_sources:
            arrow_table = pq.read_table(f"{awkward}/{table}.parquet")
            Path(sources[table]).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table.take(list(range(offset, len(arrow_table), 2))),
                f"{sources[table]}/half-{offset}.parquet",
            )

    def run_stream():
        return getattr(jobs, name)(spark, sources, output=f"{tmp_path}/live", batches=1)

    write_input_half(1)
    run_stream()
    write_input_half(0)
    with stopping(
        sinks, "move", lambda *args: args[-1].endswith(f"{failing_table}/batch=1")
    ):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream()
    run_stream()

    # Without its commit log entry, Spark replays the last batch even though every table has already committed it.
    for commit_file in (tmp_path / "live/checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    assert_matches_sql(run_stream(), name, awkward)


@pytest.mark.parametrize(
    "name",
    ["stream_editor_sessions", "stream_unsigned_approvals", "stream_deadline_board"],
)
def test_stream_continues_from_snapshots(spark, awkward, tmp_path, monkeypatch, name):
    monkeypatch.setattr(batch_tables, "MAX_FOLDERS", 2)
    assert_matches_sql(
        getattr(jobs, name)(spark, awkward, output=str(tmp_path), batches=5),
        name,
        awkward,
    )
    assert list(tmp_path.glob("*/snapshot=*"))


def test_single_file_is_split_into_multiple_micro_batches(spark, awkward, tmp_path):
    jobs.stream_current_status(spark, awkward, output=str(tmp_path), batches=4)
    assert len(list((tmp_path / "documents").glob("batch=*"))) == 4


def append_source_rows(spark, source_dir: Path, name: str, *rows, **defaults) -> None:
    source(spark, name, *rows, **defaults).coalesce(1).write.parquet(
        f"{source_dir}/{name}.parquet", mode="append"
    )


def make_event(event_id: int, event_time: str, status_code: int = 20) -> dict:
    return {
        "id": event_id,
        "server_time_at_create": event_time,
        "statuscode": status_code,
        "parentdocunids": "card",
        "user_name_creator_fio": "editor",
    }


def test_late_event_merges_two_sessions(spark, tmp_path):
    def refresh_sessions():
        sessions_df = jobs.stream_editor_sessions(
            spark, tmp_path, output=f"{tmp_path}/live"
        )
        return sessions_df.select("first_at", "last_at", "events")

    nine_am = at("2024-01-10 09:00")
    ten_am = at("2024-01-10 10:00")
    append_source_rows(
        spark,
        tmp_path,
        "status_event",
        make_event(1, "2024-01-10 09:00"),
        make_event(2, "2024-01-10 10:00"),
    )
    assert_rows_equal(refresh_sessions(), [(nine_am, nine_am, 1), (ten_am, ten_am, 1)])
    append_source_rows(
        spark,
        tmp_path,
        "status_event",
        make_event(3, "2024-01-10 09:30"),
        make_event(2, "2024-01-10 10:00"),
    )
    assert_rows_equal(refresh_sessions(), [(nine_am, ten_am, 3)])


def test_decision_is_buffered_until_second_distinct_activation_in_same_month(
    spark, tmp_path
):
    def refresh_access_updates():
        return jobs.stream_access_updates(
            spark, tmp_path, output=f"{tmp_path}/live"
        ).select("event_id")

    append_source_rows(
        spark, tmp_path, "resource_card", {"unid": "card", "resourcetypecode": "1"}
    )
    first_activation = make_event(2, "2024-01-06")
    append_source_rows(
        spark,
        tmp_path,
        "status_event",
        make_event(1, "2024-01-05", 190),
        first_activation,
        first_activation,
        make_event(3, "2024-02-01"),
    )
    assert_rows_equal(refresh_access_updates(), [(2,), (3,)])
    append_source_rows(spark, tmp_path, "status_event", make_event(4, "2024-01-01"))
    assert_rows_equal(refresh_access_updates(), [(1,), (2,), (3,), (4,)])


def test_late_arriving_visa_signed_within_deadline_retracts_alert(spark, tmp_path):
    def refresh_alerts():
        return jobs.stream_unsigned_approvals(
            spark, tmp_path, output=f"{tmp_path}/live"
        ).select("approval_id")

    def append_visas(*timestamps: str) -> None:
        append_source_rows(
            spark,
            tmp_path,
            "visa",
            *({"created": timestamp} for timestamp in timestamps),
            mostparentdocunid="p",
            currentlevel=1,
        )

    append_source_rows(
        spark,
        tmp_path,
        "approval",
        {"unid": "p"},
        {"unid": None},
        created="2024-01-10 12:00",
    )
    append_visas("2024-01-10 11:59:59.999", "2024-01-13 12:00:00.001")
    assert_rows_equal(refresh_alerts(), [(1,), (2,)])
    append_visas("2024-01-13 12:00")
    assert_rows_equal(refresh_alerts(), [(2,)])


def test_running_stream_processes_new_files(spark, tmp_path):
    append_source_rows(spark, tmp_path, "status_event", make_event(1, "2024-01-10", 10))
    table = CurrentStatus(spark, tmp_path, f"{tmp_path}/live")
    stream_df = read_folder_stream(
        spark, f"{tmp_path}/status_event.parquet", "status_event", files_per_batch=10
    )
    query = table.start({"status_event": stream_df}, processingTime="0 seconds")
    try:
        query.processAllAvailable()
        append_source_rows(
            spark, tmp_path, "status_event", make_event(2, "2024-01-09", 20)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        table.read().select("event_id", "statuscode", "last_activation"),
        [(1, 10, at("2024-01-09"))],
    )
