"""Read and write a tokenized corpus as ORC files sorted by ascending ``doc_id``.

ORC stores token ids with integer run-length encoding, which also bit-packs them. Stripes can be read in parallel,
and row indexes and Bloom filters on ``doc_id`` enable data skipping. A small manifest records each shard's token
count, so a document's global offset can be computed without scanning other documents.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64

from docketry.llm.batches import Batches, list_array, map_batches, slice_text_batches
from docketry.llm.documents import select_texts
from docketry.llm.tokenizing import (
    ENCODE_BYTES,
    END_ID,
    read_tokenizer_json,
    worker_encoder,
)
from docketry.llm.totals import (
    SHARD_COLUMNS,
    SHARD_TOTALS_SCHEMA,
    add_shard_offsets,
    shard_totals,
    with_global_offset,
)
from docketry.sources.sinks import staged_folder

FILE_SCHEMA = f"doc_id bigint, n_tokens bigint, ids array<int>, {SHARD_COLUMNS}"
# The leading underscore makes Spark ignore the manifest when reading the data folder.
MANIFEST = "_manifest/shards"


def _read_orc_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FILE_SCHEMA).orc(folder)


def write_token_files(
    documents: DataFrame,
    tokenizer_file: str | os.PathLike,
    folder: str,
    *,
    end_id: int = END_ID,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each row, append ``end_id``, and atomically write the token ids to a new ``folder``.

    A null or empty text is encoded as just ``end_id``. Null document ids sort first. Rows with duplicate ids are all
    written, consecutively and ordered by text hash. ``index_stride`` is the number of rows per row index entry and
    per Bloom filter; ORC requires at least 1,000.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_file)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, ENCODE_BYTES):
            ids, offsets = worker_encoder(tokenizer_json).encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": list_array(ids, offsets),
                }
            )

    # Sort before tokenizing: texts are smaller than their token ids, and the sort's sampling pass would otherwise
    # tokenize everything twice. Adding the source partition id to the sort key avoids skew from heavily duplicated rows.
    texts = select_texts(documents, spark_partition_id().alias("origin"))
    sorted_texts = texts.orderBy("doc_id", xxhash64("text"), "origin").drop("origin")
    options = {
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokenized = map_batches(
        sorted_texts,
        lambda batches: add_shard_offsets(encode_batches(batches), "n_tokens"),
        FILE_SCHEMA,
    )
    with staged_folder(tokenized.sparkSession, folder) as staging_path:
        tokenized.write.options(**options).orc(staging_path, compression="zstd")
        shard_totals(
            _read_orc_files(tokenized.sparkSession, staging_path), "n_tokens"
        ).write.orc(f"{staging_path}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as ``doc_id``, ``n_tokens``, ``ids`` and ``start``, the document's global token offset.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and ``ids`` is read only if it is selected.
    """
    manifest = spark.read.schema(SHARD_TOTALS_SCHEMA).orc(f"{folder}/{MANIFEST}")
    return with_global_offset(_read_orc_files(spark, folder), manifest, "start")
