"""Queries that run the corpus operators with production settings on a folder of ``<table>.parquet`` inputs.

For operators with large outputs, the query returns lengths and checksums that can be compared across runs.
"""

import os
import zlib
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    crc32,
    equal_null,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
)

from docketry.llm.batches import Batches, flatten_list_array, map_batches
from docketry.llm.chat import format_conversations, extract_masked_texts, parse_turns
from docketry.llm.exact_duplicates import exact_duplicates
from docketry.llm.languages import fit_language_model, identify_languages
from docketry.llm.license_templates import FAMILY_NAMES, NOTICES
from docketry.llm.licenses import scan_licenses
from docketry.llm.mixing import mixing_schedule, tempered_weight_table
from docketry.llm.near_duplicates import near_duplicates
from docketry.llm.packing import pack_documents
from docketry.llm.similar_vectors import similar_vectors
from docketry.llm.token_files import read_token_files, write_token_files
from docketry.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from docketry.sources.locations import child_location
from docketry.sources.scratch import new_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
FILE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(child_location(os.fspath(folder), f"{name}.parquet"))


def _tokenizer_file(name: str, tokenizers: str | None) -> Path:
    if not (folder := tokenizers or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity >= 0.85 on five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), 0.85)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the minimum id with the same text, ignoring whitespace differences."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def embedding_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each label's embeddings into connected components by cosine similarity >= 0.93."""
    return similar_vectors(read_table(spark, folder, "embeddings"), 0.93)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then return sizes and digests of the re-parsed turns and the text under the loss mask.

    Partial SHA-256 digests cannot be merged, so unlike formatting, this report needs each conversation in a single row.
    """
    formatted = col("formatted")
    segments = format_conversations(turns).withColumn(
        "turns", parse_turns(formatted, col("continued_role"))
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_segment = struct(
        "segment",
        array_join(lines, "").alias("transcript"),
        array_join(extract_masked_texts(formatted, col("loss_mask")), "").alias("loss"),
    )
    conversations = segments.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length(formatted)).alias("formatted_chars"),
        sort_array(collect_list(parsed_segment)).alias("segments"),
    )
    loss_text = array_join("segments.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("segments.transcript", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, excluding the 25% ``held_out`` split from model training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = equal_null(
        crc32(col("doc_id").cast("string").cast("binary")) % 4, lit(2)
    )
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    language = col("language").alias("lang_pred")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), language, "score", "spans"
    )


def training_sequences(
    documents: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 4,096 tokens."""
    return pack_documents(
        documents, _tokenizer_file(PACKING_TOKENIZER, tokenizers), 4096
    )


def packed_pieces(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return one row per piece of the ``training_sequences``, with a checksum of its packed token ids."""
    sequences = training_sequences(documents, tokenizers)
    token_ids = substring(
        "ids", (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    pieces = sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids_crc32", crc32(token_ids)
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(
    spark: SparkSession, folder: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Return the ``packed_pieces`` of all documents."""
    return packed_pieces(read_table(spark, folder, "documents"), tokenizers)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the ``toxic`` flags in the folder's ``labels`` table."""
    labels = read_table(spark, folder, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity and whether it is rejected as toxic."""
    return score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and the positions of license family names (its *base* matches)."""
    scanned = scan_licenses(
        read_table(spark, folder, "documents"), FAMILY_NAMES + NOTICES
    )
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a mixing schedule for all documents, weighting each source by the square root of its size."""
    documents = read_table(spark, folder, "documents")
    return mixing_schedule(documents, tempered_weight_table(documents))


def _compute_checksums(batches: Batches) -> Batches:
    for batch in batches:
        token_ids, offsets = flatten_list_array(batch["ids"])
        checksums = [
            zlib.crc32(token_ids[start:end].astype("<u4"))
            for start, end in pairwise(offsets.tolist())
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def token_file_contents(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each one's start offset, token count and checksum."""
    output = output or new_scratch_folder(spark)
    write_token_files(
        read_table(spark, folder, "documents"),
        _tokenizer_file(FILE_TOKENIZER, tokenizers),
        output,
    )
    stored = read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", "ids"
    )
    return map_batches(
        stored,
        _compute_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )
