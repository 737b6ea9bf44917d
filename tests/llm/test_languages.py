import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from docketry.llm.batches import lengths_to_offsets
from docketry.llm.languages import fit_language_model, identify_languages
from docketry.llm.queries import document_languages, read_table
from docketry.llm.viterbi import best_spans
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_random_words
from tests.support import assert_rows_equal

# Alphabets of three synthetic languages.
ALPHABETS = {"front": "abcdefghijklmn", "back": "klmnopqrstuvwx", "east": "абвгдежзик"}


def generate_text(language, num_words, seed=0):
    return " ".join(
        generate_random_words(random.Random(seed), num_words, ALPHABETS[language])
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(language, 400, seed), language)
        for language in ALPHABETS
        for seed in range(1, 20)
    ]
    return fit_language_model(
        make_corpus(
            spark,
            [*rows, (None, None, "mute"), (0, "unlabelled", None)],
            ", lang string",
        )
    )


@pytest.mark.parametrize("penalty", [0, 12, 5000])
def test_best_spans_score_matches_reference_viterbi(penalty):
    offsets = lengths_to_offsets([0, 1, 700, 0, 64, 3, 129, 0])
    scores = np.random.default_rng(penalty).integers(-10, 1, (3, offsets[-1]), np.int32)
    span_starts, labels = best_spans(scores, offsets, penalty)
    path = np.repeat(labels, np.diff([*span_starts, offsets[-1]]))
    for indices in np.split(np.arange(offsets[-1]), offsets[1:-1]):
        best = np.zeros(3)
        for i in indices:
            best = np.maximum(best, best.max() - penalty) + scores[:, i]
        assert (
            scores[path[indices], indices].sum()
            - penalty * np.count_nonzero(np.diff(path[indices]))
            == best.max()
        )


def test_accuracy_on_held_out_documents(spark, large_sample):
    labeled = document_languages(spark, large_sample).join(
        read_table(spark, large_sample, "documents"), "doc_id"
    )
    metrics = (
        "avg(CAST(lang = lang_pred AS int))",
        "count(*)",
        "min(score)",
        "max(score)",
    )
    accuracy, num_held_out, min_score, max_score = (
        labeled.filter("held_out").selectExpr(*metrics).first()
    )
    assert (
        accuracy > 0.98
        and 2000 < num_held_out < 3000
        and 0 <= min_score <= max_score <= 1
    )


def test_mixed_language_text_is_split_into_spans_ignoring_single_foreign_word(
    spark, model
):
    parts = [
        f"{generate_text('front', 30)} tuv {generate_text('front', 30)}",
        generate_text("east", 20).upper(),
        generate_text("back", 25),
    ]
    text = "😀 " + ". ".join(parts) + "!"
    (result,) = identify_languages(make_corpus(spark, [(1, text)]), model).collect()
    assert [(text[start:end], lang) for start, end, lang in result.spans] == list(
        zip(parts, ["front", "east", "back"])
    )
    assert result.language == "front" and 0.5 < result.score < 0.7


def test_edge_case_rows_and_unicode_scripts(spark, model):
    rows = [*EDGE_CASE_TEXTS, (10, "12 + 3 😀"), (11, "щюя"), (12, "日本語")]
    result = identify_languages(make_corpus(spark, rows), model).collect()
    predictions = {row.doc_id: (row.language, row.score) for row in result}
    assert len(result) == len(rows) and model.languages == ["back", "east", "front"]
    assert {predictions[doc_id] for doc_id in (1, 2, 3, 10)} == {("und", 0)}
    assert predictions[11] == ("east", pytest.approx(1)) and predictions[12] == (
        "back",
        pytest.approx(1 / 3),
    )


def test_empty_input_and_empty_training_set(spark, model):
    empty_df = make_corpus(spark, []).withColumn("lang", lit("none"))
    assert identify_languages(empty_df, model).isEmpty()
    predictions = identify_languages(
        make_corpus(spark, [(1, "words"), (2, None)]), fit_language_model(empty_df)
    )
    assert_rows_equal(predictions.select("language", "score"), [("und", 0.0)] * 2)
