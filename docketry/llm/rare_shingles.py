"""Group texts by their rarest shingles, for large groups that LSH banding cannot separate, such as filled-in forms.

Implements the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(WWW 2008). All texts sort their shingles in the same order, rarest first. The overlap of two texts is bounded by the
number of shingles remaining in either from their first shared shingle onwards (the ``left`` column), so only a short
prefix of each text is needed to generate candidates.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from docketry.llm.batches import list_array, map_text_batches
from docketry.llm.shingles import shingle_hashes
from docketry.operators.skew import spread_join
from docketry.sources.scratch import materialize

_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, text_key bigint, n_shingles bigint, shingles array<bigint>"
)


def _shingle_sets(shingle_words: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes, offsets = shingle_hashes(batch["text"], shingle_words)
    with_counts = batch.select(["doc_id", "text_key"]).append_column(
        "n_shingles", pa.array(np.diff(offsets))
    )
    return with_counts.append_column(
        "shingles", list_array(hashes.view(np.int64), offsets)
    )


def _prefix_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each text's shared shingles for which at least ``threshold`` of its set remains (the prefix filter)."""
    postings = shingle_sets.select("text_key", explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().filter(col("count") > 1)
    by_frequency_desc = sort_array(collect_list(struct("count", "shingle")), asc=False)[
        "shingle"
    ]
    by_text = spread_join(
        postings, shared_shingles, ["shingle"], probe=postings
    ).groupBy("text_key")
    return (
        by_text.agg(by_frequency_desc.alias("shared"))
        .join(shingle_sets.drop("shingles"), "text_key")
        .select(
            "doc_id", "n_shingles", posexplode("shared").alias("commoner", "shingle")
        )
        .select(
            "doc_id",
            "n_shingles",
            "shingle",
            (col("commoner").cast("bigint") + 1).alias("left"),
        )
        .filter(
            col("left") * threshold.denominator
            >= col("n_shingles") * threshold.numerator
        )
    )


def rare_shingle_groups(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """``anchor``, ``doc_id``, ``n_shingles`` and ``leads``, from distinct rows of ``doc_id`` and a non-null ``text``.

    Two texts with a Jaccard similarity of ``threshold`` or more share an anchor under which the smaller one ``leads``.
    A text with too much of its own to link with any other is in no group.
    """

    def passes_positional_filter(size_col: str) -> Column:
        total_size = col("n_shingles") + col(size_col)
        return (
            col("left") * (threshold.denominator + threshold.numerator)
            >= total_size * threshold.numerator
        )

    keyed = texts.withColumn("text_key", xxhash64("doc_id", "text"))
    shingle_sets = materialize(
        map_text_batches(
            keyed, partial(_shingle_sets, shingle_words), _SHINGLE_SET_SCHEMA
        )
    )
    prefixes = materialize(
        _prefix_shingles(shingle_sets, threshold).withColumn(
            "leads", passes_positional_filter("n_shingles")
        )
    )
    leaders = prefixes.filter("leads").groupBy("shingle")
    buckets = leaders.agg(
        F.min("doc_id").alias("anchor"), F.min("n_shingles").alias("smallest")
    )
    members = spread_join(prefixes, buckets, ["shingle"], probe=prefixes).filter(
        passes_positional_filter("smallest")
    )
    return members.groupBy("anchor", "doc_id").agg(
        *(F.max(name).alias(name) for name in ("n_shingles", "leads"))
    )
