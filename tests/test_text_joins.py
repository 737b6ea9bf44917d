"""Tests comparing substring and edit-distance joins with brute-force results. All strings are synthetic."""

import random

import pytest

from docketry.operators import containment, similarity
from docketry.operators.containment import contains_join
from docketry.operators.similarity import edit_distance_join
from tests.support import assert_rows_equal, make_df


def assert_substring_matches(spark, texts, substrings):
    matches_df = contains_join(
        make_df(spark, "id int, text string", enumerate(texts)),
        "text",
        make_df(spark, "needle string", [(substring,) for substring in substrings]),
        "needle",
    )
    pairs = (
        (text_id, text, substring)
        for text_id, text in enumerate(texts)
        for substring in set(substrings)
        if text and substring
    )
    assert_rows_equal(
        matches_df,
        [
            (text_id, substring, text.index(substring) + 1)
            for text_id, text, substring in pairs
            if substring in text
        ],
    )


@pytest.mark.parametrize("seed", range(3))
def test_matches_substrings_of_any_length_across_blocks(
    spark, monkeypatch, full_probe, seed
):
    monkeypatch.setattr(containment, "BLOCK", 7)
    monkeypatch.setattr(containment, "SECTION", 20)
    rng = random.Random(seed)
    texts = ["".join(rng.choices("abя😀\n", k=rng.randrange(150))) for _ in range(40)]
    slices = [
        (rng.choice(texts), rng.randrange(60), rng.choice([1, 2, 3, 5, 9, 17, 40, 90]))
        for _ in range(60)
    ]
    substrings = [text[start : start + length] for text, start, length in slices]
    assert_substring_matches(
        spark,
        [*texts, *(text.replace("\nb", ";") for text in texts), None],
        [*substrings, None, ""],
    )


def test_matches_special_characters_literally(spark):
    substrings = ["a.c", "%", "_", "[x]", "\\", "^-", "&&", " ", "A"]
    assert_substring_matches(
        spark, ["abc", "a.c [x] 100%", "x\\y^-z&&", "a"], substrings
    )


def test_matches_overlapping_and_nested_substrings(spark):
    substrings = ["СГ-11/23", "ВСГ-11/23", "СГ-11/23.Д1", "СГ-1/23"]
    assert_substring_matches(spark, ["см. ВСГ-11/23.Д1 и СГ-1/23, СГ-1/23"], substrings)


def test_matches_substring_at_end_of_long_text(spark):
    assert_substring_matches(
        spark, ["0123456789" * 5000 + "9876"], ["99876", "0123456789" * 30, "00"]
    )


def test_long_undelimited_text_is_searched_in_bounded_chunks(spark, monkeypatch):
    original_first_hits = containment._first_hits
    captured_dfs = []
    monkeypatch.setattr(
        containment,
        "_first_hits",
        lambda runs_df, *args: captured_dfs.append(runs_df)
        or original_first_hits(runs_df, *args),
    )
    rng = random.Random(0)
    ids = [f"{rng.getrandbits(128):032X}" for _ in range(8000)]
    assert_substring_matches(spark, ["x" + "".join(ids)], ids)
    assert (
        max(len(row["_run"]) for row in captured_dfs[0].collect())
        < containment.SECTION + 32
    )


def test_matches_substrings_from_large_alphabet(spark):
    substrings = [
        chr(0x4E00 + 2 * i) + "x" for i in range(containment.MAX_ALPHABET_SIZE + 1)
    ]
    assert_substring_matches(
        spark, ["\n" + substrings[7] + substrings[-1], "x"], substrings
    )


def test_null_and_empty_substrings_do_not_match(spark):
    assert_substring_matches(spark, ["abc"], [None, ""])


def edit_distance(left: str, right: str) -> int:
    current_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, current_row = current_row, [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
    return current_row[-1]


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "а", "😀"])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(
    ("edits", "small_side"), [(0, 48), (1, 1), (2, 48), (2, 1), (3, 4)]
)
def test_finds_all_pairs_within_edit_distance_regardless_of_bucket_splits(
    spark, monkeypatch, edits, small_side
):
    monkeypatch.setattr(similarity, "SMALL_SIDE", small_side)
    rng = random.Random(edits)
    words = ["".join(rng.choices("абв", k=rng.randrange(7))) for _ in range(70)]
    targets = [*words[:30], *(f"ооо {word} сервис" for word in words)]
    queries = [add_typos(rng, text) for text in targets]
    input_dfs = (
        make_df(spark, "name string", [(text,) for text in [*texts, None]])
        for texts in (queries, targets)
    )
    pairs = [
        (query, target, edit_distance(query, target))
        for query in set(queries)
        for target in set(targets)
    ]
    assert_rows_equal(
        edit_distance_join(*input_dfs, edits),
        [pair for pair in pairs if pair[2] <= edits],
    )
