"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the document schema. Every result is materialized as Parquet, so losing an executor recomputes at most
part of one stage.

``run`` reports how the documents were packed. ``publish``, which is also the script entry point, writes the
training sequences themselves and is resumable.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from docketry.llm.exact_duplicates import drop_exact_duplicates
from docketry.llm.mixing import mix_sources, tempered_weight_table
from docketry.llm.near_duplicates import drop_near_duplicates
from docketry.llm.queries import (
    packed_pieces,
    read_table,
    toxicity_model,
    training_sequences,
)
from docketry.llm.toxicity import drop_toxic
from docketry.session import build_session
from docketry.sources.locations import child_location, exists
from docketry.sources.scratch import materialize
from docketry.sources.sinks import publish_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs, 0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, weighted by the square root of their size, until one is exhausted."""
    return mix_sources(docs, tempered_weight_table(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4,096 token ids and return the document chunks in each."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write the training sequences with their token ids to ``output/sequences`` and return them.

    Each earlier stage is checkpointed to a sibling directory named after the stage. Directories are published
    atomically, and a stage is skipped if its directory exists. An interrupted run therefore resumes where it
    stopped, and different input requires a different ``output``.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        if not exists(spark, stage_path := child_location(output, name)):
            publish_folder(stage(spark, docs, sf_dir), stage_path)
        docs = spark.read.parquet(stage_path)
    if not exists(spark, sequences_path := child_location(output, "sequences")):
        publish_folder(training_sequences(docs), sequences_path)
    return spark.read.parquet(sequences_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the results; name it again to resume"
    )
    arguments = parser.parse_args()
    with build_session() as session:
        print(publish(session, arguments.tables, arguments.output).count(), "sequences")
