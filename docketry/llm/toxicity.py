"""Score document toxicity with ordinal regression on words and word stems.

A *term* is a lowercased word, or a short byte prefix that approximates its stem. Each term has two features: presence
and density. Spark counts all terms in a bounded sample of labeled documents and selects those associated with
toxicity; only their sparse feature matrix is collected to the driver for fitting. Scoring requires no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sqrt,
    struct,
    xxhash64,
)

from docketry.llm.batches import (
    add_package_to_worker_path,
    map_text_batches,
    offsets_to_parent_indices,
    matrix_to_list_array,
    run_start_mask,
    slice_text_batches,
)
from docketry.llm.documents import select_texts
from docketry.llm.hashing import GOLDEN_RATIO_64
from docketry.llm.ordinal import Feature, fit_ordinal, sigmoid
from docketry.llm.shingles import shingle_hashes
from docketry.llm.words import BYTE_MASKS, Words
from docketry.sources.scratch import materialize

STEM_BYTES = (4, 5, 6, 7, 8)
# Density is the number of occurrences per this many words, log-scaled to dampen values above one.
DENSITY_WORDS = 100
# Minimum z-score of a term's toxic document count. The term must also occur in at least two toxic documents.
MIN_ASSOCIATION = 3.0
# Maximum number of sparse matrix entries collected to the driver.
MAX_ENTRIES = 2_000_000

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_FILTER_BITS = 18
_SCORE_SCHEMA = "doc_id bigint, severity double, grade int, p_toxic double, toxic boolean, probabilities array<double>"


def _extract_terms(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return hash arrays for whole words and each stem length (0 if a word is too short), and per-text word offsets."""
    words = Words.split(pc.utf8_lower(texts), _SEPARATORS)
    prefixes, lengths = words.heads(), words.lengths
    stems = [
        (prefixes & BYTE_MASKS[size]) * GOLDEN_RATIO_64 * (lengths >= size)
        for size in STEM_BYTES
    ]
    return [words.hashes(), *stems], words.bounds


def _term_occurrences(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse document-term matrix for a sorted ``vocabulary`` as row indices, term indices and densities."""
    term_arrays, offsets = _extract_terms(texts)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[vocabulary >> (64 - _FILTER_BITS)] = True
    flat_indices = []
    for terms in term_arrays:
        positions = np.flatnonzero(
            prefilter[(terms >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        term_indices = np.minimum(
            np.searchsorted(vocabulary, terms[positions]), len(vocabulary) - 1
        )
        in_vocab = vocabulary[term_indices] == terms[positions]
        flat_indices.append(
            (np.searchsorted(offsets, positions[in_vocab], "right") - 1)
            * len(vocabulary)
            + term_indices[in_vocab]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, term_indices = np.divmod(flat_indices, max(len(vocabulary), 1))
    return (
        rows,
        term_indices,
        np.log1p(
            counts * DENSITY_WORDS / np.maximum(np.diff(offsets)[rows], DENSITY_WORDS)
        ),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted ``terms``, their presence and density ``weights``, and ``thresholds`` between ``grades``."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        rows, term_indices, densities = _term_occurrences(texts, self.terms)
        scores = np.bincount(
            rows,
            self.weights[term_indices, 0] + self.weights[term_indices, 1] * densities,
            len(texts),
        )
        return np.diff(
            sigmoid(self.thresholds - scores[:, None]), axis=1, prepend=0, append=1
        )


def _with_signature(batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes, offsets = shingle_hashes(batch["text"], 5)
    min_hashes = np.append(hashes.view(np.int64), 0)[offsets[:-1]] * (
        np.diff(offsets) > 0
    )
    return batch.append_column("signature", pa.array(min_hashes))


def _sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest ``doc_id`` hashes.

    A plain top-k would send ``size`` rows from every partition to a single task, so rows are first filtered by a hash
    threshold that keeps about ``2 * size`` in total.
    """
    df = materialize(df)
    id_hash = xxhash64("doc_id")
    max_hash = min((2 * size + 100) * 2**64 // max(df.count(), 1), 2**64 - 1) - 2**63
    return df.filter(id_hash <= max_hash).orderBy(id_hash, "doc_id").limit(size)


def _training_examples(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample labeled texts and drop near-duplicates, so rare words in a heavily duplicated text do not look toxic."""
    doc_grades = (
        labels.filter(col("grade") >= 0)
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    matched_grades = doc_grades.join(documents.select("doc_id"), "doc_id", "left_semi")
    sample = broadcast(_sample_by_hash(matched_grades, sample_size))
    texts = (
        select_texts(documents)
        .join(sample, "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
    )
    with_signatures = map_text_batches(
        texts,
        _with_signature,
        "doc_id bigint, grade int, text string, signature bigint",
    )
    first_example = F.min(struct("doc_id", "grade", "text")).alias("first")
    return (
        with_signatures.groupBy("signature", "grade")
        .agg(first_example)
        .select("first.*")
    )


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    term_arrays, offsets = _extract_terms(batch["text"])
    terms = np.concatenate(term_arrays)
    rows = np.tile(offsets_to_parent_indices(offsets), len(term_arrays))
    encoded = pa.array(terms[terms != 0].view(np.int64)).dictionary_encode()
    flat_indices = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * batch.num_rows + rows[terms != 0]
    )
    term_indices, rows = np.divmod(
        flat_indices[run_start_mask(flat_indices)], batch.num_rows
    )
    toxic_counts = np.bincount(
        term_indices[batch["grade"].to_numpy()[rows] > 0],
        minlength=len(encoded.dictionary),
    )
    return pa.record_batch(
        {
            "term": encoded.dictionary,
            "documents": np.bincount(term_indices),
            "toxic": toxic_counts,
        }
    )


def _select_top_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> np.ndarray:
    """Return the terms most associated with toxicity, in descending order of z-score."""
    counts = (
        map_text_batches(
            examples, _count_terms, "term bigint, documents bigint, toxic bigint"
        )
        .groupBy("term")
        .sum()
    )
    doc_count = col("sum(documents)")
    toxic_count = col("sum(toxic)")
    z_score = (toxic_count - doc_count * toxic_rate) / sqrt(
        doc_count * toxic_rate * (1 - toxic_rate)
    )
    significant_terms = counts.filter(
        (toxic_count > 1) & (z_score >= MIN_ASSOCIATION)
    ).orderBy(z_score.desc(), "term")
    top_terms = (
        significant_terms.limit(max_terms)
        .select("term", doc_count.alias("documents"))
        .toArrow()
    )
    return (
        top_terms["term"]
        .to_numpy()
        .view(np.uint64)[np.cumsum(top_terms["documents"].to_numpy()) <= MAX_ENTRIES]
    )


def _matrix_entries(vocabulary: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    rows, term_indices, densities = _term_occurrences(batch["text"], vocabulary)
    return pa.record_batch(
        {
            "term": term_indices,
            "doc_id": batch["doc_id"].take(rows),
            "density": densities,
        }
    )


def _build_features(
    examples: DataFrame, sorted_ids: np.ndarray, terms: np.ndarray
) -> list[Feature]:
    """Build a presence feature followed by a density feature for each term, with examples ordered by id."""
    vocabulary = np.sort(terms)
    entries = map_text_batches(
        examples,
        partial(_matrix_entries, vocabulary),
        "term bigint, doc_id bigint, density double",
    )
    entries = entries.toArrow().sort_by(
        [("term", "ascending"), ("doc_id", "ascending")]
    )
    rows = np.searchsorted(sorted_ids, entries["doc_id"].to_numpy())
    densities = entries["density"].to_numpy()
    offsets = np.searchsorted(entries["term"].to_numpy(), np.arange(len(terms) + 1))
    term_slices = [
        slice(offsets[index], offsets[index + 1])
        for index in np.searchsorted(vocabulary, terms)
    ]
    presence = np.ones(len(rows))
    return [
        (rows[term_slice], values[term_slice])
        for term_slice in term_slices
        for values in (presence, densities)
    ]


def _flags_to_grades(
    features: list[Feature], weights: np.ndarray, flags: np.ndarray, num_levels: int
) -> np.ndarray:
    """Bucket flagged rows into grades 1 to ``num_levels`` by quantile of their model score."""
    scores = np.zeros(len(flags))
    for (rows, values), weight in zip(features, weights):
        scores[rows] += weight * values
    return flags * (
        1
        + np.searchsorted(
            np.quantile(scores[flags > 0], np.arange(1, num_levels) / num_levels),
            scores,
        )
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 20_000,
    max_terms: int = 5_000,
    flag_levels: int = 3,
    sparsity: float = 1.0,
    shrinkage: float = 0.05,
) -> ToxicityModel:
    """Fit a model to ``labels``, which has ``doc_id`` and an integer ``grade`` (0 is clean, higher is more severe).

    Training uses at most ``sample_size`` labeled documents, sampled by id hash, and ``max_terms`` terms. If the labels
    are binary (0 and 1), an initial fit identifies the toxic terms, the flagged documents are bucketed by score into
    ``flag_levels`` grades, and the model is refitted on those grades.

    Labels with a null id, a null or negative grade, or no matching document are ignored. If a document has several
    labels, the highest is used. With only one grade the model always predicts that grade, and with none it predicts 0.
    """
    examples = materialize(_training_examples(documents, labels, sample_size))
    train_labels = examples.select("doc_id", "grade").toArrow().sort_by("doc_id")
    grades, ranks = np.unique(train_labels["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return ToxicityModel(
            np.zeros(0, np.uint64),
            np.zeros((0, 2)),
            np.zeros(0),
            np.append(grades, 0)[:1],
        )

    # Make grades relative to the lowest observed grade, which may not be 0.
    examples = examples.withColumn("grade", col("grade") - int(grades[0]))
    terms = _select_top_terms(examples, float(np.mean(ranks > 0)), max_terms)
    features = _build_features(examples, train_labels["doc_id"].to_numpy(), terms)
    weights, thresholds = fit_ordinal(features, ranks, sparsity, shrinkage)
    if grades.tolist() == [0, 1] and flag_levels > 1:
        grades, ranks = np.unique(
            _flags_to_grades(features, weights, ranks, flag_levels), return_inverse=True
        )
        active = np.flatnonzero(np.repeat(weights.reshape(-1, 2).any(axis=1), 2))
        weights[active], thresholds = fit_ordinal(
            [features[i] for i in active], ranks, sparsity, shrinkage
        )

    weights = weights.reshape(-1, 2)
    nonzero_indices = [index for index in np.argsort(terms) if weights[index].any()]
    return ToxicityModel(
        terms[nonzero_indices], weights[nonzero_indices], thresholds, grades
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``severity`` (the expected grade), ``grade`` (the median), ``p_toxic``,
    ``toxic`` and the per-grade ``probabilities``.

    ``p_toxic`` is the probability of a grade above 0, and a row is toxic if it is at least ``threshold``. Rows are
    scored independently, including duplicates and rows with a null id. A null or empty text gets the same score as
    a text with no toxic terms, which is the model's minimum.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        probabilities = model.probabilities(batch["text"])
        p_toxic = np.minimum(probabilities @ (model.grades > 0), 1)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "severity": probabilities @ model.grades,
                "grade": model.grades[
                    np.argmax(probabilities.cumsum(axis=1) > 0.5, axis=1)
                ].astype(np.int32),
                "p_toxic": p_toxic,
                "toxic": p_toxic >= threshold,
                "probabilities": matrix_to_list_array(probabilities),
            }
        )

    return map_text_batches(select_texts(documents), score_batch, _SCORE_SCHEMA)


def _is_toxic(model: ToxicityModel, threshold: float) -> Column:
    @arrow_udf("boolean")
    def is_toxic(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        p_toxic = [
            model.probabilities(batch["text"]) @ (model.grades > 0) for batch in batches
        ]
        return pa.array(np.concatenate([np.zeros(0), *p_toxic]) >= threshold)

    return is_toxic(make_valid_utf8(coalesce("text", lit(""))))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` would flag as toxic, keeping all columns, in one pass without a join."""
    add_package_to_worker_path(documents.sparkSession)
    return documents.filter(~_is_toxic(model, threshold))
