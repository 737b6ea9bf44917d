"""Language identification for documents and for spans within mixed-language documents.

A word's script determines its candidate languages. Naive Bayes scores the candidates using character trigram and
whole-word features, and Viterbi decoding labels the words with a penalty for each language switch.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType

from docketry.functions.literals import array_literal
from docketry.llm.batches import (
    Batches,
    list_array,
    map_batches,
    offsets_to_parent_indices,
    slice_text_batches,
)
from docketry.llm.documents import select_texts
from docketry.llm.scripts import FEATURE_BITS, NUM_SCRIPTS, ScriptWords
from docketry.llm.viterbi import best_spans

UNDETERMINED = "und"
# The model takes 0.5 MB per language and is copied to every task.
MAX_LANGUAGES = 200
# Minimum fraction of a language's words that must be in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.02
# Interpolation weight of the cross-language mean in each feature distribution. Bounds the evidence from one feature.
SMOOTHING = 0.05
# Scores are fixed-point integers with this many units per nat.
UNITS = 16
# Overlapping features double-count evidence, so it is scaled by this factor when computing confidence.
EVIDENCE_SHARE = 0.25
# Amount a task scores at once, measured as number of languages times bytes of text.
SCORING_CHUNK_SIZE = 2 << 20

_NUM_FEATURES = 1 << FEATURE_BITS
_NUM_CELLS = _NUM_FEATURES + NUM_SCRIPTS
_RESULT_SCHEMA = "doc_id bigint, language string, score double, spans array<struct<start bigint, end bigint, language string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Feature ``weights`` and a mask of the scripts used (``writes``) for each of the sorted ``languages``."""

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray

    def word_scores(self, words: ScriptWords, floor: int) -> np.ndarray:
        """Return a language-by-word score matrix, relative to each word's best score and clipped at ``floor``.

        Languages that don't use a word's script score ``floor``. If no language uses it, they all score the same.
        """
        scores = np.zeros((len(self.languages), len(words.scripts)), np.int64)
        scripts_present = np.bincount(words.scripts, minlength=NUM_SCRIPTS) > 0
        for language_index in np.flatnonzero(
            self.writes[:, scripts_present].any(axis=1)
        ):
            weights = self.weights[language_index]
            trigram_scores = np.add.reduceat(
                weights[words.letter_features], words.letter_bounds[:-1], dtype=np.int64
            )
            scores[language_index] = trigram_scores + weights[words.word_features]
        scores[~self.writes.take(words.scripts, axis=1)] = np.iinfo(np.int64).min // 2
        return np.maximum(scores - scores.max(axis=0), floor).astype(np.int32)


def _count_features(languages: int, batches: Batches) -> Batches:
    counts = np.zeros(languages * _NUM_CELLS, np.int64)
    for batch in slice_text_batches(batches):
        words = ScriptWords.split(batch["text"])
        language_offsets = np.repeat(
            batch["language"].to_numpy() * _NUM_CELLS, np.diff(words.bounds)
        )
        np.add.at(counts, language_offsets + words.word_features, 1)
        np.add.at(counts, language_offsets + _NUM_FEATURES + words.scripts, 1)
        np.add.at(
            counts,
            np.repeat(language_offsets, np.diff(words.letter_bounds))
            + words.letter_features,
            1,
        )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})


def fit_language_model(
    documents: DataFrame, *, sample_size: int = 10_000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``. Rows where either is null are ignored; duplicate rows all count.

    Languages with more than ``sample_size`` documents are downsampled to about that size using a hash of the text.
    With no training rows, the model contains only ``und``.
    """
    labelled = documents.select("text", col("lang").cast("string")).dropna()
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(doc_counts) or [UNDETERMINED]

    language_index = (
        array_position(array_literal(languages, StringType()), col("lang")) - 1
    )
    doc_count = get(
        array_literal(list(doc_counts.values()), LongType()), language_index.cast("int")
    )
    sample = labelled.filter(pmod(xxhash64("text"), doc_count) < sample_size)
    sample = sample.select(
        language_index.alias("language"), make_valid_utf8("text").alias("text")
    )
    cell_counts = map_batches(
        sample, partial(_count_features, len(languages)), "cell bigint, count bigint"
    )
    cell_counts = (
        cell_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), _NUM_CELLS), np.float32)
    counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    feature_probs, script_probs = (
        part / np.maximum(part.sum(axis=1)[:, None], 1)
        for part in np.hsplit(counts, [_NUM_FEATURES])
    )
    lift = feature_probs / np.maximum(
        feature_probs.mean(axis=0), np.finfo(np.float32).tiny
    )
    weights = np.rint(UNITS * np.log((1 - SMOOTHING) * lift + SMOOTHING)).astype(
        np.int16
    )
    return LanguageModel(languages, weights, script_probs >= MIN_SCRIPT_SHARE)


def _identify_batch(
    model: LanguageModel, penalty: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = ScriptWords.split(batch["text"])
    row_indices = np.arange(batch.num_rows)
    # Clipping is safe: a label more than two switch penalties below a word's best score is never on the best path.
    scores = model.word_scores(words, floor=-2 * penalty - 1)
    start_indices, labels = best_spans(scores, words.bounds, penalty)
    end_indices = np.append(start_indices, scores.shape[1])[1:]
    span_bounds = np.searchsorted(start_indices, words.bounds)

    logits = np.add.reduceat(scores, start_indices, axis=1, dtype=np.int64) * (
        EVIDENCE_SHARE / UNITS
    )
    likelihoods = np.exp(logits - logits.max(axis=0))
    confidence = likelihoods[labels, np.arange(len(labels))] / likelihoods.sum(axis=0)
    span_letter_counts = (
        words.letter_bounds[end_indices] - words.letter_bounds[start_indices]
    )
    letter_counts, weighted_counts = np.zeros((2, batch.num_rows, len(model.languages)))
    np.add.at(
        letter_counts,
        (offsets_to_parent_indices(span_bounds), labels),
        span_letter_counts,
    )
    np.add.at(
        weighted_counts,
        (offsets_to_parent_indices(span_bounds), labels),
        span_letter_counts * confidence,
    )

    best_labels = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    names = pa.array([*model.languages, UNDETERMINED])
    span_ends = (
        words.starts[end_indices - 1]
        + words.letter_bounds[end_indices]
        - words.letter_bounds[end_indices - 1]
    )
    spans = [words.starts[start_indices], span_ends, names.take(labels)]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "language": names.take(
                np.where(total_letters > 0, best_labels, len(model.languages))
            ),
            "score": weighted_counts[row_indices, best_labels]
            / np.maximum(total_letters, 1)
            * model.writes.any(),
            "spans": list_array(
                pa.StructArray.from_arrays(spans, ["start", "end", "language"]),
                span_bounds,
            ),
        }
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, switch_penalty: float = 40.0
) -> DataFrame:
    """Return ``doc_id``, ``language``, a ``score`` from 0 to 1 and ``spans`` for each row, based only on its text.

    Each span is a half-open range [``start``, ``end``) of zero-based code point offsets aligned to word boundaries.
    Each language switch costs ``switch_penalty`` nats. The document's language is the one with the most letters,
    with ties broken by name. The score is that language's fraction of the letters, weighted by span confidence.

    Null texts and texts without letters get ``und``, score 0 and no spans. Rows are processed independently,
    including duplicates and rows with a null id.
    """
    identify = partial(_identify_batch, model, round(switch_penalty * UNITS))
    slice_bytes = SCORING_CHUNK_SIZE // max(len(model.languages), 4)
    return map_batches(
        select_texts(documents),
        lambda batches: map(identify, slice_text_batches(batches, slice_bytes)),
        _RESULT_SCHEMA,
    )
