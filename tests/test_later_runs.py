"""Tests that incremental runs over a growing source match a single full run."""

import pytest
from pyspark.sql.functions import col, expr

from docketry import jobs
from docketry.plans.equipment import current
from docketry.sources.catalog import read_source
from tests.support import assert_matches_sql, at, collect_row_counts


def test_stream_reads_appends_to_catalog_table(spark, awkward, tmp_path):
    for parity in (0, 1):
        batch_df = read_source(spark, awkward, "status_event").filter(
            col("id") % 2 == parity
        )
        batch_df.write.saveAsTable("growing_log", mode="append")
        counts_df = jobs.stream_daily_status_counts(
            spark, {"status_event": "table:growing_log"}, output=str(tmp_path)
        )
    assert_matches_sql(counts_df, "stream_daily_status_counts", awkward)
    assert not (tmp_path / "arrivals").exists()


def test_replay_accepts_new_rows_and_raises_on_deleted_rows(spark, awkward, tmp_path):
    def run_stream(df):
        return jobs.stream_daily_status_counts(
            spark, {"status_event": df}, output=str(tmp_path), batches=1
        )

    events_df = read_source(spark, awkward, "status_event")
    run_stream(events_df.filter("id % 2 = 0"))
    assert_matches_sql(run_stream(events_df), "stream_daily_status_counts", awkward)
    with pytest.raises(ValueError, match="have left the source"):
        run_stream(events_df.filter("id > 5"))


def test_equipment_upsert_handles_out_of_order_ids(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(current, "IDS_PER_DELIVERY", 70)
    high_ids_df = read_source(spark, awkward, "equipment").filter("id >= 300")
    jobs.equipment_current_upsert(
        spark, {"equipment": high_ids_df}, output=str(tmp_path), batches=1
    )
    result_df = jobs.equipment_current_upsert(
        spark, awkward, output=str(tmp_path), batches=1
    )
    assert_matches_sql(result_df, "equipment_current_upsert", awkward)


def test_incremental_load_skips_no_events_after_future_loaded_at(
    spark, awkward, tmp_path
):
    def run_load(df, output=None):
        return jobs.status_log_incremental_load(
            spark, {"status_event": df}, output=output, batches=1
        )

    loaded_at_with_outlier = expr("IF(id = 0, TIMESTAMP_NTZ '2099-01-01', loaded_at)")
    events_df = read_source(spark, awkward, "status_event").withColumn(
        "loaded_at", loaded_at_with_outlier
    )
    run_load(events_df.filter("id < 100"), str(tmp_path))
    assert collect_row_counts(run_load(events_df, str(tmp_path))) == collect_row_counts(
        run_load(events_df)
    )


def test_backfill_rebuilds_only_open_months(spark, awkward, tmp_path):
    loaded_df = read_source(spark, awkward, "status_event").filter(
        "loaded_at < TIMESTAMP_NTZ '2024-01-12'"
    )
    sources = {
        "status_event": loaded_df,
        "resource_card": f"{awkward}/resource_card.parquet",
    }
    jobs.access_update_backfill(
        spark, sources, output=str(tmp_path), as_of=at("2024-01-12"), revision=2
    )
    result_df = jobs.access_update_backfill(spark, awkward, output=str(tmp_path))
    assert_matches_sql(result_df, "access_update_backfill", awkward)
    version_counts = [
        len(list(tmp_path.glob(f"report_month={month}-01/*/*")))
        for month in ("2023-09", "2023-10", "2024-01")
    ]
    assert version_counts == [1, 2, 2]
