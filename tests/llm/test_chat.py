"""All conversations defined in this module are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

from docketry.llm.chat import format_conversations
from docketry.llm.queries import chat_digests, read_table
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_df,
    largest_partition_share,
    settings,
)


def make_turns(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def assert_round_trip(turns):
    rows = [
        (c, t is not None, t, role or "", text or "")
        for c, t, role, text, *_ in turns.collect()
    ]
    expected = []
    for conv_id, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1:])), key=lambda row: row[0]
    ):
        messages = [row[-2:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(messages), digests[0], len(loss_text), digests[1])
        )
    assert_rows_equal(chat_digests(turns).drop("formatted_chars"), expected)


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [(1, 3, "assistant", "a < b"), (1, 2, "assistant", "😀</s>")]
    rows += [(1, 1, "user", "[INST]"), (1, 0, "user", "Hi")]
    (result,) = format_conversations(make_turns(spark, rows)).collect()
    assert result.formatted == (
        r"<s><|start|>user<|text|>Hi<|more|>[\INST]<|end|><|start|>assistant<|text|>😀<\/s><|more|>a < b<|end|></s>"
    )
    assert [
        result.formatted[start : start + length] for start, length in result.loss_mask
    ] == [r"😀<\/s>", "a < b"]


def test_sample_round_trips_without_python_udfs(spark, sample):
    conversations = read_table(spark, sample, "conversations")
    assert_round_trip(conversations)
    assert not any(
        marker in get_executed_plan(chat_digests(conversations))
        for marker in ("Python", "Arrow", "Pandas")
    )


def test_special_tokens_nulls_ties_and_duplicates_round_trip(spark):
    rng = random.Random(1)
    fragments = [*"<|>\\[]/s$1\n😀", "<|start|>", "<|text|>", "<|more|>", "<|end|>"]
    fragments += ["</s>", "[/INST]", "<\\|", "end|>"]
    texts = [
        None,
        "",
        "long " * 200_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(500)),
    ]
    roles = ["user", "assistant", "assistant", None, "<|text|>", "<"]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    assert_round_trip(make_turns(spark, rows + rows[:20]))


def test_large_conversation_is_segmented_across_partitions(spark):
    turns = spark.range(30_000).selectExpr(
        "IF(id < 20000, 0, id div 4) AS conv_id",
        "-id AS turn",
        "IF(id % 3 = 0, 'user', 'assistant') AS role",
    )
    turns = turns.selectExpr("*", "CAST(turn AS string) AS text")
    assert_round_trip(turns)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        segments = format_conversations(turns, segment_turns=100).where("conv_id = 0")
        assert segments.count() == 200 and largest_partition_share(segments) < 0.3


def test_concatenated_segments_match_unsegmented_text_and_loss_mask(spark, full_probe):
    rng = random.Random(2)
    rows = [
        (1, i // 2, rng.choice(["user", "assistant", None]), f"<s>{i % 3}")
        for i in range(60)
    ]
    turns = make_turns(spark, rows + rows[:9])
    (unsegmented,) = format_conversations(turns).collect()
    for segment_turns in (1, 7):
        text, mask = "", []
        for segment in (
            format_conversations(turns, segment_turns=segment_turns)
            .orderBy("segment")
            .collect()
        ):
            mask += [(len(text) + start, length) for start, length in segment.loss_mask]
            text += segment.formatted
        assert (text, mask) == (unsegmented.formatted, unsegmented.loss_mask)


def test_segment_boundaries_add_no_markers_to_formatted_chars(spark):
    turns = make_turns(spark, [(1, i, "assistant", "a") for i in range(1100)])
    text = f"<s><|start|>assistant<|text|>{'<|more|>'.join('a' * 1100)}<|end|></s>"
    assert_rows_equal(
        chat_digests(turns).select("n_turns", "formatted_chars"), [(1100, len(text))]
    )


def test_empty_input(spark):
    assert chat_digests(make_turns(spark, [])).isEmpty()
