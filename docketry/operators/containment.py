"""Multi-pattern substring search, implemented with equi-joins.

Neither side has to fit in memory, and texts are never cross-joined with the needles (the search strings):

1. Long texts are split into overlapping *sections*, which keeps the work linear in text length and spreads it
   across tasks. Each section is reduced to its *runs*, the spans containing only characters that occur in needles.
   Runs are highly repetitive, so they are deduplicated before searching.
2. At every offset in a run, the next few characters are joined to the needle prefixes to get candidate lengths.
3. Only substrings of those lengths are joined to the needles. Each offset has at most one candidate per length,
   regardless of how many needles share a prefix.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    instr,
    least,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    split,
    unhex,
    when,
    xxhash64,
)

from docketry.operators.skew import spread_join
from docketry.sources.scratch import materialize

MAX_PREFIX_LENGTH = 32
# A new prefix width is added once needles are at least this many times as long as the previous width.
PREFIX_LENGTH_RATIO = 4
# Above this alphabet size, extracting runs saves little, so the full text is searched instead.
MAX_ALPHABET_SIZE = 512
# Indexing into a UTF-8 string requires a linear scan, so long runs are first split into overlapping blocks.
BLOCK = 256
# Stride between sections, increased to the maximum needle length if that is greater.
SECTION = 2048


def _profile_needles(needles: DataFrame) -> tuple[list[int], set[str], int]:
    """Return the needles' prefix widths (ascending), alphabet and maximum length.

    Collects one row per power-of-two length bucket to the driver.
    """
    chars_df = needles.select(
        F.length("_needle").alias("length"),
        explode(split("_needle", "")).alias("letter"),
    )
    width = least("length", lit(MAX_PREFIX_LENGTH))
    stats_df = chars_df.groupBy(floor(log2(width))).agg(
        F.min(width), F.max("length"), collect_set("letter")
    )
    widths, alphabet, max_length = [], set(), 0
    for _, min_width, max_length, chars in sorted(stats_df.collect()):
        alphabet.update(chars)
        if not widths or min_width >= PREFIX_LENGTH_RATIO * widths[-1]:
            widths.append(min_width)
    return widths, alphabet, max_length


def _run_pattern(alphabet: set[str], min_length: int) -> str:
    """Build a regex matching the spans of text that could contain a needle."""
    if len(alphabet) > MAX_ALPHABET_SIZE:
        return f"(?s).{{{min_length},}}"
    code_points = enumerate(sorted(map(ord, alphabet)))
    spans = [
        [code for _, code in span]
        for _, span in groupby(code_points, lambda pair: pair[1] - pair[0])
    ]
    return (
        "["
        + "".join(f"\\x{{{span[0]:x}}}-\\x{{{span[-1]:x}}}" for span in spans)
        + f"]{{{min_length},}}"
    )


def _overlapping_chunks(text: str, stride: int, overlap: int) -> Column:
    """Split a text column into chunks that start ``stride`` characters apart and overlap by ``overlap``."""
    chunks = regexp_extract_all(
        text, lit(f"(?s)(?=(.{{1,{stride + overlap}}})).{{1,{stride}}}"), 1
    )
    return when(octet_length(text) > stride, chunks).otherwise(array(text))


def _extract_runs(
    texts: DataFrame, text: str, pattern: str, max_needle_length: int
) -> DataFrame:
    """Explode each text into its distinct runs per section, with the text position of each first occurrence."""
    stride = max(SECTION, max_needle_length)
    section_cols = posexplode(
        _overlapping_chunks(text, stride, max_needle_length - 1)
    ).alias("_section_no", "_section")
    sections = texts.select(*texts.drop(text).columns, section_cols)
    runs = sections.withColumn(
        "_run", explode(array_distinct(regexp_extract_all("_section", lit(pattern), 0)))
    )
    position = col("_section_no") * stride + instr("_section", col("_run"))
    # Use a digest as the join key to avoid shuffling the full run once per offset.
    run_cols = {"_run_key": unhex(sha2("_run", 256)), "_run_position": position}
    return runs.withColumns(run_cols).drop("_section_no", "_section")


def _run_prefix_hashes(runs: DataFrame, widths: list[int]) -> DataFrame:
    """Hash the substring of each prefix width at every offset of every run."""
    blocks = _overlapping_chunks("_run", BLOCK, widths[-1] - 1)
    max_offset = least(lit(BLOCK - 1), F.length("block") - col("width"))
    return (
        runs.select("_run_key", posexplode(blocks).alias("block_no", "block"))
        .withColumn("width", explode(lit(widths)))
        .filter(max_offset >= 0)
        .withColumn("step", explode(sequence(lit(0), max_offset)))
        .select(
            "_run_key",
            (col("block_no") * BLOCK + col("step")).alias("_offset"),
            xxhash64(F.substring("block", col("step") + 1, col("width"))).alias(
                "opening"
            ),
        )
    )


def _needle_prefix_hashes(needles: DataFrame, widths: list[int]) -> DataFrame:
    """Return distinct (prefix hash, needle length) pairs, using the widest prefix that fits each needle."""
    length = F.length("_needle")
    width = coalesce(*(when(length >= width, width) for width in reversed(widths)))
    prefix_hash = xxhash64(F.substring("_needle", 1, width))
    return needles.select(
        prefix_hash.alias("opening"), length.alias("length")
    ).distinct()


def _first_hits(runs: DataFrame, needles: DataFrame, widths: list[int]) -> DataFrame:
    """Return the offset of the first match of each needle in each distinct run."""
    prefix_matches = spread_join(
        _run_prefix_hashes(runs, widths),
        _needle_prefix_hashes(needles, widths),
        ["opening"],
    )
    substring = F.substring("_run", col("_offset") + 1, col("length")).alias("_needle")
    candidates = spread_join(prefix_matches, runs, ["_run_key"]).select(
        "_run_key", "_offset", substring
    )
    matches = spread_join(candidates, needles, ["_needle"], "left_semi")
    return matches.groupBy("_run_key", "_needle").agg(F.min("_offset").alias("_offset"))


def contains_join(
    texts: DataFrame, text: str, needles: DataFrame, needle_col: str
) -> DataFrame:
    """Join rows of ``texts`` to the distinct needles that occur in ``text`` as literal substrings.

    The result has the other columns of ``texts``, the needle, and ``first_position`` (1-based, in code points).
    Rows with equal values in those other columns are treated as one. Null and empty needles never match.
    """
    passthrough_cols = [name for name in texts.columns if name != text]
    needles = materialize(
        needles.select(col(needle_col).alias("_needle"))
        .filter(col("_needle") != "")
        .distinct()
    )
    widths, alphabet, max_needle_length = _profile_needles(needles)
    if not widths:
        return texts.limit(0).select(
            *passthrough_cols,
            col(text).alias(needle_col),
            lit(0).alias("first_position"),
        )

    runs = materialize(
        _extract_runs(texts, text, _run_pattern(alphabet, widths[0]), max_needle_length)
    )
    matches = _first_hits(runs.select("_run_key", "_run").distinct(), needles, widths)
    return (
        spread_join(runs.drop("_run"), matches, ["_run_key"], probe=runs)
        .groupBy(*passthrough_cols, col("_needle").alias(needle_col))
        .agg(F.min(col("_run_position") + col("_offset")).alias("first_position"))
    )
