import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, xxhash64

from docketry.llm.ordinal import fit_ordinal
from docketry.llm.queries import read_table
from docketry.llm.toxicity import (
    _sample_by_hash,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_random_words
from tests.support import assert_rows_equal, make_df

# Synthetic insults, keyed by toxicity grade.
INSULTS = {0: "", 1: "grumpish", 3: "snarfle", 4: "vorgaz"}


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, grade int", rows)


def generate_graded_text(grade, seed, suffix=""):
    return " ".join(
        [*generate_random_words(random.Random(seed), 40), INSULTS[grade] + suffix]
    )


@pytest.fixture(scope="module")
def model(spark):
    grades = list(enumerate([0, 0, 0, 1, 3, 4] * 100))
    documents = make_corpus(
        spark,
        [
            (doc_id, generate_graded_text(grade, doc_id, "abcde"[doc_id % 5]))
            for doc_id, grade in grades
        ],
    )
    return fit_toxicity(
        documents, labels(spark, [*grades, (None, 4), (0, None), (5, 0), (9999, 7)])
    )


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    feature_matrix = rng.random((20_000, 4)) < 0.2
    weights = [0, 1, 2, 4]
    thresholds = [1, 2.5, 5]
    grades = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    features = [
        (np.flatnonzero(column), np.ones(column.sum())) for column in feature_matrix.T
    ]
    fitted = fit_ordinal(features, grades, sparsity=1.0, shrinkage=0.05)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.12)


@pytest.mark.parametrize("rows, size", [(0, 5), (3, 5), (50_000, 1), (50_000, 300)])
def test_sample_by_hash_selects_rows_with_smallest_hashes(spark, rows, size):
    ids = spark.range(rows).toDF("doc_id")
    assert_rows_equal(
        _sample_by_hash(ids, size), ids.orderBy(xxhash64("doc_id")).take(size)
    )


def test_predicts_grade_for_unseen_texts_and_suffixes(spark, model):
    documents = make_corpus(
        spark,
        [
            (grade, generate_graded_text(grade, 5000 + grade, "ness").upper())
            for grade in INSULTS
        ],
    )
    for row in score_toxicity(documents, model).collect():
        assert (row.grade, row.toxic) == (row.doc_id, row.doc_id > 0)
        assert row.severity == pytest.approx(row.doc_id, abs=0.3) and sum(
            row.probabilities
        ) == pytest.approx(1)


def test_predicts_held_out_sample_labels(spark, large_sample):
    documents = read_table(spark, large_sample, "documents")
    binary_labels = read_table(spark, large_sample, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    model = fit_toxicity(documents, binary_labels.filter("doc_id % 4 > 0"))
    scored = score_toxicity(documents, model).join(
        binary_labels.filter("doc_id % 4 = 0").toDF("doc_id", "flag"), "doc_id"
    )
    rejection_rates = dict(
        scored.groupBy("flag").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )


def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    documents = make_corpus(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (20, generate_graded_text(3, 1)),
            (21, EDGE_CASE_TEXTS[3][1] + " vorgaz"),
        ],
    )
    non_toxic_ids = [doc_id for doc_id, _ in EDGE_CASE_TEXTS]
    assert_rows_equal(
        score_toxicity(documents, model).filter("NOT toxic").select("doc_id"),
        zip(non_toxic_ids),
    )
    filtered = drop_toxic(documents, model)
    assert filtered.columns == documents.columns
    assert_rows_equal(filtered.select("doc_id", "text"), EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    "grades, toxic",
    [
        ([], False),
        ([(1, 0)], False),
        ([(1, 1)], True),
        ([(1, 1), (6, 0), (5, 0)], False),
    ],
)
def test_insufficient_labels_produce_constant_model(spark, grades, toxic):
    documents = make_corpus(spark, EDGE_CASE_TEXTS)
    scores = score_toxicity(documents, fit_toxicity(documents, labels(spark, grades)))
    assert_rows_equal(scores.select("toxic"), [(toxic,)] * len(EDGE_CASE_TEXTS))


def test_empty_input(spark, model):
    assert (
        score_toxicity(make_corpus(spark, []), model).isEmpty()
        and drop_toxic(make_corpus(spark, []), model).isEmpty()
    )
