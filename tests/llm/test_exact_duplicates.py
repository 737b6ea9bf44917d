import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from docketry.llm import exact_duplicates as operator
from docketry.llm.exact_duplicates import (
    DigestIndex,
    drop_exact_duplicates,
    exact_duplicates,
    text_digests,
)
from docketry.llm.perfect_hash import PerfectHash
from docketry.llm.queries import exact_duplicate_groups
from docketry.plain_sql import plain_sql
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus
from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    largest_partition_share,
    settings,
)


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 4), np.uint64)
    keys[:, :3] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * len(perfect_hash.bits) <= 4 * size + 128


def test_sample_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(plain_sql("exact_duplicate_groups")).fetchall()
    assert_rows_equal(exact_duplicate_groups(spark, sample), expected)


def test_edge_case_rows_and_whitespace_normalization(spark):
    variants = [
        (10, "a b"),
        (11, "a\r\n \x0bb"),
        (12, "a\u00a0b"),
        (13, "a b "),
        (14, "A b"),
        (15, EDGE_CASE_TEXTS[3][1]),
    ]
    singletons = [(doc_id, doc_id, 1) for doc_id in (-8, 3, 5, 12, 13, 14)]
    duplicates = [
        (doc_id, pair[0], 2)
        for pair in [(1, 2), (4, 15), (6, 7), (10, 11)]
        for doc_id in pair
    ]
    result = exact_duplicates(make_corpus(spark, EDGE_CASE_TEXTS + variants))
    assert_rows_equal(
        result.select("doc_id", "keep_id", "group_size"), singletons + duplicates
    )


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    documents = make_corpus(spark, EDGE_CASE_TEXTS)
    deduplicated = drop_exact_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_rows_equal(deduplicated.select("doc_id"), zip([-8, 1, 3, 4, 5, 6]))


def test_shared_id_is_kept_for_texts_where_it_is_the_lowest(spark):
    documents = make_corpus(spark, [(1, "a"), (2, "a"), (2, "b"), (2, "c"), (3, "c")])
    assert_rows_equal(
        drop_exact_duplicates(documents).select("doc_id", "text"),
        [(1, "a"), (2, "b"), (2, "c")],
    )


def test_deduplication_is_independent_of_row_order(spark):
    rows = [(1, "a", [("copy", i)], i) for i in range(20)]
    extra_schema = ", notes map<string, int>, `order.place` int"
    forward, reverse = (
        drop_exact_duplicates(make_corpus(spark, data, extra_schema)).collect()
        for data in (rows, rows[::-1])
    )
    assert len(forward) == 1 and forward == reverse


def test_stored_history_takes_precedence_and_slot_collisions_do_not_match(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(operator, "SHARD_DIGESTS", 16)
    history = text_digests(
        make_corpus(spark, [(5000 + i, f"text {i}") for i in range(200)])
    )
    DigestIndex.build(history, str(tmp_path / "index"))
    index = DigestIndex.open(spark, str(tmp_path / "index"))
    assert_rows_equal(index.entries(), history.collect())

    result = exact_duplicates(
        make_corpus(spark, [(i, f"text {i % 500}") for i in range(1000)]), index
    )
    expected = [
        (i, i % 500 + 5000 * (i % 500 < 200), i % 500 < 200) for i in range(1000)
    ]
    assert_rows_equal(result.select("doc_id", "keep_id", "in_history"), expected)


def test_skewed_text_is_spread_across_partitions(spark, full_probe):
    documents = spark.range(20_000).selectExpr(
        "id AS doc_id", "CAST(id * (id % 2) AS string) AS text"
    )
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": False}):
        result = exact_duplicates(documents)
        assert largest_partition_share(result) < 0.35
        assert result.agg(count_if("kept"), F.max("group_size")).first() == (
            10_001,
            10_000,
        )


def test_empty_input_and_empty_history(spark):
    empty_df = make_corpus(spark, [])
    assert exact_duplicates(empty_df).isEmpty()
    result = exact_duplicates(
        make_corpus(spark, [(2, "a"), (1, "a")]),
        DigestIndex.build(text_digests(empty_df)),
    )
    assert_rows_equal(result.select("doc_id", "keep_id"), [(1, 1), (2, 1)])
