"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = "kept digest group size score ids block position listed_id document root file words grade".split()

# Null, empty, blank and very long texts, a duplicate row, a duplicate text and a row with a null id.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, " ".join(f"w{i % 40_009}" for i in range(200_000))),
    (5, "x" * 100_000),
    (6, "Twice the same row"),
    (6, "Twice the same row"),
    (7, "Twice the same row"),
    (None, "No id at all"),
    (-8, "Ünï\u00a0cödé 😀 日本語 \x00 <|endoftext|> İ \u212a"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a documents DataFrame from (id, text) rows, adding columns that conflict with the operators' own."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string" + extra_schema, rows)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def shingle_set(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
