from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit

from docketry.llm.mixing import (
    build_fair_schedule,
    mix_sources,
    mixing_schedule,
    tempered_weights,
)
from docketry.llm.queries import source_mix
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus
from tests.support import assert_rows_equal


def make_corpus_from_sources(spark, source_sizes):
    return make_corpus(
        spark,
        [
            (n, "x" * (n % 50), s)
            for n, s in enumerate(Counter(source_sizes).elements())
        ],
        ", source string",
    )


def assert_proportional_mix(scheduled_sources, weights):
    """Assert that after every slot, each source is less than one block from its target share."""
    counts = Counter()
    total_weight = sum(weights.values())
    for num_slots, source in enumerate(scheduled_sources, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] * total_weight - num_slots * weight) < total_weight
            for name, weight in weights.items()
        )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2, 3, 7, 40]), max_size=30))
def test_fair_schedule_respects_release_times_and_deadlines(quotas):
    schedule = build_fair_schedule(quotas)
    assert all(
        release <= slot < deadline
        for slot, (_, _, release, deadline) in enumerate(schedule)
    )
    assert_proportional_mix(
        [stream for stream, *_ in schedule] * 2, dict(enumerate(quotas))
    )


def test_every_prefix_matches_target_weights_until_a_source_is_exhausted(spark):
    weights = {"hot": 5, "b": 3, "c": 1, "d": 1}
    documents = make_corpus_from_sources(
        spark, {"hot": 3000, "b": 600, "c": 400, "d": 400, "unwanted": 10}
    )
    rows = mixing_schedule(documents.repartition(7), weights, 4).collect()
    selected_rows = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert sorted(row.doc_id for row in rows) == list(range(4410))
    assert [row.position for row in selected_rows] == list(range(len(selected_rows)))
    assert all(
        row.release <= row.slot < row.deadline
        and row.weight == weights[row.source] / 10
        for row in selected_rows
    )
    assert_proportional_mix([row.source for row in selected_rows[::4]], weights)
    assert Counter(row.source for row in selected_rows) == {
        "hot": 1004,
        "b": 600,
        "c": 200,
        "d": 200,
    }

    mixed = mix_sources(documents, weights, 4)
    assert mixed.columns == documents.columns
    assert [row.doc_id for row in mixed.collect()] == [
        row.doc_id for row in selected_rows
    ]


def test_mixing_by_size_over_several_epochs(spark):
    documents = make_corpus_from_sources(spark, {"large": 3000, "small": 200})
    schedule = mixing_schedule(
        documents, {"large": 0.5, "small": 0.5}, 500, size=length("text"), epochs=3
    )
    source_sizes, row_counts = Counter(), Counter()
    for row in schedule.filter("selected").orderBy("position").collect():
        source_sizes[row.source] += max(1, row.doc_id % 50)
        row_counts[row.source] += 1
        assert abs(source_sizes["large"] - source_sizes["small"]) / 2 < 500
    assert row_counts["small"] == 600


def test_tempered_weights_cap_upsampling_and_pool_tiny_sources(spark):
    weights = tempered_weights(
        make_corpus_from_sources(spark, {"a": 1600, "b": 400, "c": 4, "d": 1, None: 1}),
        min_share=0.0015,
    )
    remaining_weight = 1 - 12 / 2006
    assert weights == pytest.approx(
        {
            "a": remaining_weight * 2 / 3,
            "b": remaining_weight / 3,
            "c": 8 / 2006,
            None: 4 / 2006,
        }
    )


def test_long_tail_sources_get_individual_weights_and_slot_windows(spark, tmp_path):
    source_sizes = {"hot": 16_000, **{f"small {i}": 16 for i in range(2000)}}
    make_corpus_from_sources(spark, source_sizes).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = source_mix(spark, str(tmp_path)).collect()
    selected_counts = Counter(row.source.split()[0] for row in rows if row.selected)
    assert selected_counts == {"small": 32_000, "hot": 512}
    total_weight = sum(size**0.5 for size in source_sizes.values())
    for row in rows:
        weight = source_sizes[row.source] ** 0.5 / total_weight
        assert (
            abs(row.weight / weight - 1) < 1e-9
            and row.release <= row.slot < row.deadline
        )
        assert (
            row.slot * weight - row.block < 1
            and row.block + 1 - (row.slot + 1) * weight < 1
        )
    assert sorted(row.position for row in rows if row.selected) == list(
        range(selected_counts.total())
    )


@pytest.mark.parametrize("weight", [200 / 15_000_000, 1e-30])
def test_schedules_source_with_tiny_weight(spark, weight):
    schedule = mixing_schedule(
        make_corpus_from_sources(spark, {"hot": 50, "rare": 100}),
        {"hot": 1 - weight, "rare": weight},
    )
    rare_rows = schedule.filter("source = 'rare'").collect()
    assert len(rare_rows) == 100 and all(
        row.weight > 0 and row.release <= row.slot < row.deadline for row in rare_rows
    )
    assert rare_rows[0].weight == pytest.approx(weight, rel=0, abs=1e-14)


def test_rejects_positions_that_overflow_64_bits(spark):
    with pytest.raises(ValueError, match="too small"):
        mixing_schedule(
            make_corpus_from_sources(spark, {"hot": 1, "rare": 1}),
            {"hot": 1, "rare": 1e-30},
            size=lit(10**6),
        )


def test_edge_case_rows(spark):
    documents = make_corpus(
        spark,
        [(*row, "a" if row[0] in (1, 2, 3, 4) else None) for row in EDGE_CASE_TEXTS],
        ", source string",
    )
    mixed = mix_sources(documents, {"a": 1, None: 1}, 1).collect()
    assert [row.source for row in mixed] == ["a", None] * 4
    assert {row[:2] for row in mixed} == {
        row for row in EDGE_CASE_TEXTS if row[0] is not None
    }


def test_duplicate_id_across_sources_resolves_to_scheduled_row(spark):
    rows = [
        (doc_id, f"from {source}", source)
        for doc_id in range(10)
        for source in (None, "b", "a")
    ]
    mixed = mix_sources(make_corpus(spark, rows, ", source string"), {"a": 1}, 1)
    assert_rows_equal(
        mixed.select("doc_id", "text"), [(doc_id, "from a") for doc_id in range(10)]
    )


def test_empty_inputs_and_negative_weights(spark):
    empty_df = make_corpus_from_sources(spark, {})
    assert mix_sources(empty_df, tempered_weights(empty_df)).isEmpty()
    assert_rows_equal(
        mixing_schedule(make_corpus_from_sources(spark, {"a": 1}), {}).select(
            "slot", "selected"
        ),
        [(None, False)],
    )
    with pytest.raises(ValueError, match="not negative"):
        mixing_schedule(empty_df, {"a": -1})
