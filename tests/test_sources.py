"""Tests for reading source extracts and writing results to directories and tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from docketry.sources import batch_tables
from docketry.sources.batch_tables import AppendTable, CounterTable, UpsertTable
from docketry.sources.catalog import read_source
from docketry.sources.csv_files import read_csv, write_csv
from docketry.sources.schemas import SchemaMismatch
from docketry.sources.scratch import materialize, get_shared_folder, temporary_folder
from docketry.sources.sinks import write_and_read_back
from tests.awkward import TEXTS
from tests.support import assert_rows_equal, at, make_df, settings, source


def test_reads_source_from_qualified_table(spark):
    make_df(spark, "ID bigint, extra string", [(7, "x")]).write.saveAsTable(
        "approval_index"
    )
    for sources in (
        "table:spark_catalog.default",
        {"approval_index": "table:spark_catalog.default.approval_index"},
    ):
        index_df = read_source(spark, sources, "approval_index")
        assert index_df.columns == ["id"]
        assert_rows_equal(index_df, [(7,)])


def test_reports_all_schema_mismatches(spark, tmp_path):
    malformed_df = (
        source(spark, "visa").drop("created").withColumn("currentlevel", lit("1"))
    )
    malformed_df.write.parquet(f"{tmp_path}/visa.parquet")
    with pytest.raises(
        SchemaMismatch,
        match="visa: currentlevel is string, not int; created is missing",
    ):
        read_source(spark, tmp_path, "visa")


def test_scratch_tables_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )
    with temporary_folder(spark) as temp_dir:
        assert materialize(spark.range(3), within=temp_dir).count() == 3
    assert not Path(temp_dir).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_writes_results_to_table_or_directory(spark, tmp_path):
    assert_rows_equal(
        write_and_read_back(spark.range(2), "table:stored_result"), [(0,), (1,)]
    )
    assert_rows_equal(
        write_and_read_back(spark.range(2), f"{tmp_path}/new/result"), [(0,), (1,)]
    )
    assert [path.name for path in (tmp_path / "new").iterdir()] == ["result"]


def test_existing_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_and_read_back(spark.range(2), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(8, numPartitions=1).filter(
        assert_true(col("id") < 7).isNull()
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_and_read_back(failing_df, f"{tmp_path}/result")
    assert not list(tmp_path.iterdir())


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic edge-case values that CSV dialects often corrupt.
    texts = [*TEXTS, None, "", " ", '"', '""', "\\", '\\"', "\n", "\r", "\r\n", "\n\n"]
    texts += ["#x", "null", "\\N", "\N{BYTE ORDER MARK}", "a\0b"]
    timestamps = [at("2023-03-12 02:30:00.000001"), None]
    rows = [
        (text_a, 1, text_b, timestamps[len(text_a or "") % 2])
        for text_a in texts
        for text_b in texts
    ] * 2
    report_df = make_df(
        spark, "a string, n bigint, b string, time timestamp_ntz", [*rows, (None,) * 4]
    )
    report_df = report_df.select("a", "n", "time", "b")
    write_csv(report_df, f"{tmp_path}/csv")
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/csv", report_df.schema), report_df.collect()
    )


# Synthetic, deliberately malformed CSV files.
@pytest.mark.parametrize(
    "content", ["a,n\nx,1,surplus\n", "a,n\nx\n", "a,n\nx,one\n", "n,a\n1,1\n"]
)
def test_malformed_csv_fails(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path), "a string, n int").collect()


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert_rows_equal(table.read(), [])
    for batch_id in (0, 1, 1):
        table.commit(batch_id, spark.range(batch_id, batch_id + 1))
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.next_batch() == 2


@pytest.mark.parametrize("max_folders", [2, 16])
def test_upserts_update_delete_and_reinsert_rows(
    spark, tmp_path, monkeypatch, max_folders
):
    monkeypatch.setattr(batch_tables, "MAX_FOLDERS", max_folders)
    table = UpsertTable(spark, str(tmp_path), "key string, value int", ["key"])
    batches = [
        [("a", 1, False), ("b", 1, False), (None, 1, False)],
        [("a", None, False), ("b", 1, True)],
        [(None, 3, False), ("c", 3, False)],
        [("c", 3, True)],
        [("b", 5, False)],
    ]
    for batch_id, rows in enumerate(batches):
        table.commit(
            batch_id, make_df(spark, "key string, value int, removed boolean", rows)
        )
    assert_rows_equal(table.read(), [("a", None), ("b", 5), (None, 3)])
    lookup_keys_df = make_df(spark, "key string", [("b",), ("c",), ("c",)])
    assert_rows_equal(table.look_up(lookup_keys_df, before=1), [("b", 1)])
    assert_rows_equal(table.look_up(lookup_keys_df, before=3), [("c", 3)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= max_folders


def test_counters_that_sum_to_zero_are_dropped(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "MAX_FOLDERS", 2)
    table = CounterTable(spark, str(tmp_path), "key string, units bigint", ["key"])
    for batch_id, rows in enumerate(
        [[("a", 2), ("b", 1)], [("a", -1)], [("b", -1)], [("a", 5)]]
    ):
        for _ in range(2):
            table.commit(batch_id, make_df(spark, "key string, units bigint", rows))
    assert_rows_equal(table.read(), [("a", 6)])


def test_snapshot_includes_batch_with_negative_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "MAX_FOLDERS", 2)
    table = CounterTable(spark, str(tmp_path), "key string, units bigint", ["key"])
    for batch_id in (-1, 0, 1):
        table.commit(batch_id, make_df(spark, "key string, units bigint", [("a", 1)]))
    assert (tmp_path / "snapshot=1").exists()
    assert_rows_equal(table.read(), [("a", 3)])


def test_small_batches_are_compacted_without_rewriting_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "MAX_FOLDERS", 2)
    table = UpsertTable(spark, str(tmp_path), "key bigint, value string", ["key"])
    large_df = spark.range(50_000).selectExpr("id AS key", "md5(string(id)) AS value")
    table.commit(0, large_df)
    for batch_id, row in enumerate(
        [(0, None, True), (1, None, True), (2, "new", False), (1, "back", False)], 1
    ):
        for _ in range(2):
            table.commit(
                batch_id,
                make_df(spark, "key bigint, value string, removed boolean", [row]),
            )
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=0",
        "merged=1_4",
    }
    assert_rows_equal(table.read().filter("key < 3"), [(1, "back"), (2, "new")])
    assert_rows_equal(table.look_up(spark.range(3).toDF("key"), before=4), [(2, "new")])

    table.commit(table.next_batch(), large_df.filter("key >= 3"))
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "snapshot=5"
    }
    assert_rows_equal(table.read().filter("key < 3"), [(1, "back"), (2, "new")])
    assert table.read().count() == 49_999


def test_key_lookup_avoids_full_table_scan(spark, tmp_path):
    table = CounterTable(spark, str(tmp_path), "key string, units bigint", ["key"])
    table.commit(
        0,
        spark.range(500_000, numPartitions=1).selectExpr(
            "md5(string(id)) AS key", "id AS units"
        ),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        matches_df = table.look_up(
            spark.range(1, 3).selectExpr("md5(string(id)) AS key"), before=1
        )
        assert sorted(row.units for row in matches_df.collect()) == [1, 2]
    scan = matches_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "parquet" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() < 50_000
    )
