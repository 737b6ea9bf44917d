"""Tests that every job with an exact result matches its plain SQL reference query."""

import pytest

from docketry import jobs
from docketry.plain_sql import has_plain_sql
from tests.awkward import write_extracts
from tests.support import assert_matches_sql, at


@pytest.mark.parametrize("name", [name for name in jobs.__all__ if has_plain_sql(name)])
@pytest.mark.parametrize("extracts", ["sample", "awkward", "empty"])
def test_job_matches_plain_sql(spark, request, extracts, name):
    source_dir = request.getfixturevalue(extracts)
    assert_matches_sql(getattr(jobs, name)(spark, source_dir), name, source_dir)


@pytest.mark.parametrize(
    "name",
    ["status_log_incremental_load", "stream_access_updates", "stream_editor_sessions"],
)
def test_job_handles_min_max_and_gregorian_cutover_timestamps(spark, tmp_path, name):
    timestamps = [at("0001-01-01"), at("1582-10-10"), at("9999-12-31 23:59:59.997")] * 2
    defaults = {
        "parentdocunids": "card",
        "statuscode": 20,
        "user_name_creator_fio": "editor",
    }
    events = [
        {"id": n, "server_time_at_create": ts, "loaded_at": ts, **defaults}
        for n, ts in enumerate(timestamps)
    ]
    source_dir = write_extracts(
        tmp_path, {"status_event": events, "resource_card": [{"id": 1, "unid": "card"}]}
    )
    assert_matches_sql(getattr(jobs, name)(spark, source_dir), name, source_dir)
