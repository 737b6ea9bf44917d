"""Licence notice detection using a positional index of rare words, implemented entirely in Spark expressions.

A single pass records the positions of template words in each file. Document frequencies determine each word's IDF
and each template's *anchor*: its required word with the highest IDF. For each template whose anchor appears in a
file, the template's postings are intersected with the file's by relative position, so words that imply the same
start form one candidate. A candidate matches if it contains every key phrase and meets the coverage threshold.
"""

import math
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from docketry.llm.license_templates import (
    FAMILY_NAMES,
    STOP_WORDS,
    NOTICES,
    LicenseTemplate,
)
from docketry.sources.scratch import materialize

# Matches runs of ASCII digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _indexed_words(template: LicenseTemplate) -> list[tuple[int, str, bool]]:
    """Return ``(offset, word, required)`` for each template word, skipping stop words outside key phrases."""
    parts = re.split(r"[\[\]]", template.wording.translate(_LOWER_CASE))
    words = [
        (word, index % 2 == 1)
        for index, part in enumerate(parts)
        for word in re.findall(WORD_PATTERN, part)
    ]
    if not any(required for _, required in words):
        raise ValueError(f"{template} has no key phrase")
    return [
        (offset, word, required)
        for offset, (word, required) in enumerate(words)
        if required or word not in STOP_WORDS
    ]


def _positional_index(documents: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return a unique ``file`` id, ``doc_id``, ``n_words`` and vocabulary word positions (``hits``) for each row."""

    def to_hit(word: Column, position: Column) -> Column:
        return when(
            word.isin(*vocabulary),
            struct(word.alias("word"), position.alias("position")),
        )

    text = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = documents.select(
        "doc_id", regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words")
    )
    hits = array_compact(transform("words", to_hit))
    files = tokenized.select(
        "doc_id", size("words").cast("bigint").alias("n_words"), hits.alias("hits")
    )
    return materialize(files.withColumn("file", monotonically_increasing_id()))


def _postings(files: DataFrame, templates: Sequence[LicenseTemplate]) -> pa.Table:
    """Build one posting per indexed word of each template, with its ``share`` of the template's total IDF."""
    num_files = files.count()
    doc_frequencies = dict(
        files.select(explode(array_distinct("hits.word")))
        .groupBy("col")
        .count()
        .collect()
    )
    postings = []
    for template_index, template in enumerate(templates):
        words = _indexed_words(template)
        idf = {
            word: 1 + math.log((1 + num_files) / (1 + doc_frequencies.get(word, 0)))
            for _, word, _ in words
        }
        required_words = [word for _, word, required in words if required]
        total_idf = sum(idf[word] for _, word, _ in words)
        template_fields = {
            "template": template_index,
            "label": template.label,
            "confidence": float(template.confidence),
            "anchor": max(required_words, key=idf.get),
            "key_words": len(required_words),
        }
        for offset, word, required in words:
            postings.append(
                {
                    **template_fields,
                    "word": word,
                    "offset": offset,
                    "is_key": required,
                    "share": idf[word] / total_idf,
                }
            )
    return pa.Table.from_pylist(postings)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = FAMILY_NAMES + NOTICES,
    *,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, sorted distinct ``labels`` and the best ``score`` for each row.

    Text is lowercased (A-Z only) and tokenized with ``WORD_PATTERN``. Each match has the template's ``start`` as a
    zero-based word offset (negative if the text begins mid-template), the ``template`` index, its ``label`` and a
    ``score``. The score is the template's confidence times its coverage: the fraction of its IDF matched at the
    expected positions, which must be at least ``min_coverage``. Words outside key phrases may therefore be changed or
    missing, but no words may be inserted between two key phrases.

    All matches are returned, including overlapping ones, ordered by start and template. Rows without matches, such
    as those with null or empty text, get empty arrays and score 0. Rows are scanned independently, including
    duplicates and rows with a null id.
    """
    if not templates:
        raise ValueError("there is no template to look for")
    vocabulary = sorted(
        {word for template in templates for _, word, _ in _indexed_words(template)}
    )
    files = _positional_index(documents, vocabulary)
    postings = _postings(files, templates)

    anchors = array_intersect(lit(postings["anchor"].unique().to_pylist()), "hits.word")
    candidate_files = files.select("file", anchors.alias("anchors"), "hits").filter(
        size("anchors") > 0
    )
    hits = candidate_files.select("file", "anchors", inline("hits"))
    # Safe to broadcast: the size of the postings table depends only on the templates.
    matched_postings = hits.join(
        broadcast(documents.sparkSession.createDataFrame(postings)), "word"
    )
    start = (col("position") - col("offset")).alias("start")
    candidates = (
        matched_postings.filter(array_contains("anchors", col("anchor")))
        .groupBy("file", start, "template", "label", "confidence", "key_words")
        .agg(
            count_if("is_key").alias("keys_found"),
            F.round(F.sum("share"), 6).alias("coverage"),
        )
    )
    verified = candidates.filter(
        (col("keys_found") == col("key_words")) & (col("coverage") >= min_coverage)
    )
    match = struct(
        "start",
        "template",
        "label",
        (col("coverage") * col("confidence")).alias("score"),
    )
    matches_by_file = verified.groupBy("file").agg(
        sort_array(collect_list(match)).alias("matches")
    )

    matches = coalesce("matches", array())
    return files.join(matches_by_file, "file", "left").select(
        "doc_id",
        "n_words",
        matches.alias("matches"),
        sort_array(array_distinct(matches["label"])).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )
