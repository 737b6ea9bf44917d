"""Similarity join that finds all pairs of texts within a small edit distance, without a cross join.

If two texts are at most k edits apart and one is split into k + 1 segments, at least one segment occurs unchanged
in the other, near its original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Texts are bucketed by
shared segment. A frequent segment, such as a company's legal form, produces an oversized bucket. Removing the
shared segment preserves the pair's edit distance, so oversized buckets are split recursively on the remaining
text until one side is small. No matching pairs are lost.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    split,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from docketry.operators.skew import spread_join
from docketry.sources.scratch import materialize

# A bucket is joined once its smaller side has at most this many rows, keeping the pair count linear in its size.
SMALL_SIDE = 48


def _assign_initial_buckets(
    texts: DataFrame, is_query: bool, target_length: Column
) -> DataFrame:
    """Assign each text to one initial bucket per target length that it could match."""
    return texts.select("text", target_length.alias("target_length")).select(
        xxhash64("target_length").alias("bucket"),
        lit(is_query).alias("is_query"),
        xxhash64("text").alias("text_key"),
        col("text").alias("rest"),
        "target_length",
    )


def _split_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Reassign each member to one bucket per candidate segment, and remove that segment from its text."""
    # The first unchanged segment can be shifted by earlier edits by at most its segment index.
    shifts = [
        (segment, shift)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    shift_array = array(
        *(
            struct(lit(index).alias("segment"), lit(offset).alias("shift"))
            for index, offset in shifts
        )
    )
    segment = col("segment")
    shift = col("shift")
    length = col("target_length")

    def segment_start(index: Column) -> Column:
        return floor(index * length / (max_edits + 1)).cast("int")

    start = segment_start(segment) + shift
    width = segment_start(segment + 1) - segment_start(segment)
    min_suffix_edits = F.abs(F.length("rest") - length - shift)
    is_feasible = (
        (start >= 0)
        & (start + width <= F.length("rest"))
        & (min_suffix_edits <= max_edits - segment)
    )
    return (
        members.select("*", inline(shift_array))
        .filter(is_feasible & (col("is_query") | (shift == 0)))
        .select(
            xxhash64("bucket", segment, substring("rest", start + 1, width)).alias(
                "bucket"
            ),
            "is_query",
            "text_key",
            overlay("rest", lit(""), start + 1, width).alias("rest"),
            (length - width).alias("target_length"),
        )
        .distinct()
    )


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate for a group's longest common prefix length, computed from its min and max texts."""
    char_matches = zip_with(
        split(F.min(text), ""), split(F.max(text), ""), lambda x, y: x.eqNullSafe(y)
    )
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip the prefix and suffix shared by all texts in a bucket, which preserves their edit distances."""
    remainder = col("rest")
    min_length = F.min(F.length("rest"))
    prefix_length = least(_common_prefix_length(remainder), min_length)
    suffix_length = least(
        _common_prefix_length(reverse(remainder)), min_length - prefix_length
    )
    affixes = members.groupBy("bucket").agg(
        prefix_length.alias("head"), (prefix_length + suffix_length).alias("removed")
    )
    stripped_cols = {
        "rest": substring(
            remainder, col("head") + 1, F.length(remainder) - col("removed")
        ),
        "target_length": col("target_length") - col("removed"),
    }
    return (
        spread_join(members, affixes, ["bucket"])
        .withColumns(stripped_cols)
        .select(*members.columns)
    )


def _candidate_keys(members: DataFrame, max_edits: int) -> DataFrame:
    """Return the hash keys of candidate query and target pairs that share a bucket after splitting."""
    finalized_dfs = []
    while True:
        members = materialize(_split_buckets(members, max_edits))
        smaller_side = least(count_if("is_query"), count_if(~col("is_query")))
        # Once the remaining length is at most max_edits, further splitting cannot separate the texts.
        is_oversized = (smaller_side > SMALL_SIDE) & (
            F.max("target_length") > max_edits
        )
        buckets = members.groupBy("bucket").agg(
            smaller_side.alias("smaller_side"), is_oversized.alias("crowded")
        )
        final_buckets = buckets.filter((col("smaller_side") > 0) & ~col("crowded"))
        finalized_dfs.append(
            spread_join(members, final_buckets, ["bucket"], "left_semi")
        )
        if buckets.filter("crowded").isEmpty():
            break
        members = spread_join(
            members, buckets.filter("crowded"), ["bucket"], "left_semi", probe=members
        )
        members = _strip_common_affixes(members)
    members = materialize(
        reduce(DataFrame.unionByName, finalized_dfs).select(
            "bucket", "is_query", "text_key", "rest"
        )
    )

    def alias_columns(side: str, df: DataFrame) -> DataFrame:
        return df.select(
            "bucket",
            col("text_key").alias(f"{side}_key"),
            col("rest").alias(f"{side}_rest"),
        )

    queries = alias_columns("query", members.filter("is_query"))
    targets = alias_columns("target", members.filter("NOT is_query"))
    pairs = spread_join(queries, targets, ["bucket"])
    return pairs.filter(
        levenshtein("query_rest", "target_rest", max_edits) >= 0
    ).select("query_key", "target_key")


def edit_distance_join(
    queries: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return all distinct (query, target) pairs with a Levenshtein distance of at most ``max_edits``.

    Both inputs have a single text column. The result has ``query``, ``target`` and ``distance``, the minimum
    number of code point insertions, deletions and substitutions.
    """
    queries, targets = (
        texts.toDF("text").dropna().distinct() for texts in (queries, targets)
    )
    length = F.length("text")
    target_lengths = explode(
        sequence(greatest(length - max_edits, lit(0)), length + max_edits)
    )
    members = _assign_initial_buckets(queries, True, target_lengths).unionByName(
        _assign_initial_buckets(targets, False, length)
    )
    pairs = _candidate_keys(members, max_edits).distinct()
    for side, texts in (("query", queries), ("target", targets)):
        lookup_df = texts.select(
            xxhash64("text").alias(f"{side}_key"), col("text").alias(side)
        )
        pairs = pairs.join(lookup_df, f"{side}_key")
    scored_pairs = pairs.select(
        "query", "target", levenshtein("query", "target", max_edits).alias("distance")
    )
    return scored_pairs.filter(col("distance") >= 0)
