"""Exact text deduplication against a persisted index of previously seen texts.

The index is a Parquet table with one row per shard of digests. Each row holds a minimal perfect hash, plus the full
digests and canonical document ids in slot order. Only digests are shuffled, and duplicates are counted before the
shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from docketry.llm.batches import (
    add_package_to_worker_path,
    list_array,
    map_groups,
    flatten_binary_array,
)
from docketry.llm.documents import select_documents_by_keys
from docketry.llm.perfect_hash import PerfectHash
from docketry.operators.skew import spread_join
from docketry.session import get_shuffle_partitions
from docketry.sources.scratch import materialize
from docketry.sources.sinks import write_and_read_back

# Target number of digests per shard (3 MB when full). Also the approximate number a task looks up at a time.
SHARD_DIGESTS = 1 << 16

_SHARD_SCHEMA = "shard bigint, level_sizes array<bigint>, bits binary, digests array<binary>, winners array<bigint>"
_LOOKUP_SCHEMA = "digest binary, first_id bigint, group_size bigint, winner bigint"


def _text_sha256() -> Column:
    # Single spaces are already normalised, so skipping them saves one replacement per word.
    return sha2(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        ),
        256,
    )


def text_digests(documents: DataFrame) -> DataFrame:
    """Return distinct pairs of a non-null ``doc_id`` and the SHA-256 ``digest`` of its normalised text."""
    digests = documents.select(
        col("doc_id").cast("bigint"), unhex(_text_sha256()).alias("digest")
    )
    return digests.filter(isnotnull("doc_id")).distinct()


def _digests_to_keys(digests: pa.Array) -> np.ndarray:
    return flatten_binary_array(digests)[0].view("<u8").reshape(-1, 4)


def _shard_id(num_shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(num_shards))


def _build_shard(entries: pa.Table) -> pa.Table:
    keys = _digests_to_keys(entries["digest"].combine_chunks())
    perfect_hash = PerfectHash.build(keys)
    by_slot = entries.take(np.argsort(perfect_hash.slots(keys)))
    offsets = np.array([0, len(keys)])
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": list_array(by_slot["digest"].combine_chunks(), offsets),
            "winners": list_array(by_slot["doc_id"].combine_chunks(), offsets),
        }
    )


def _look_up_in_shard(groups: pa.Table, shard: pa.Table) -> pa.Table:
    canonical_ids = pa.nulls(groups.num_rows, pa.int64())
    if groups.num_rows and shard.num_rows:
        keys = _digests_to_keys(groups["digest"].combine_chunks())
        slots = PerfectHash(
            shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
        ).slots(keys)
        is_member = (slots >= 0) & (
            _digests_to_keys(shard["digests"][0].values)[slots] == keys
        ).all(axis=1)
        canonical_ids = pa.array(
            shard["winners"][0].values.to_numpy()[slots], mask=~is_member
        )
    return groups.drop_columns("part").append_column("winner", canonical_ids)


@dataclass(frozen=True)
class DigestIndex:
    """An index mapping each distinct text digest in a corpus to its canonical (smallest) document id."""

    table: DataFrame
    shards: int

    @classmethod
    def build(cls, digests: DataFrame, location: str | None = None) -> "DigestIndex":
        """Build an index from ``text_digests`` output and write it to a new directory at ``location``.

        Without a location, the index lasts for the lifetime of the application. To add a batch, build a new index
        from the existing index's ``entries`` and the batch's digests.
        """
        canonical = materialize(
            digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        num_shards = max(
            get_shuffle_partitions(digests.sparkSession),
            math.ceil(canonical.count() / SHARD_DIGESTS),
        )
        table = map_groups(
            canonical.withColumn("shard", _shard_id(num_shards)),
            ["shard"],
            _build_shard,
            _SHARD_SCHEMA,
        )
        return cls(
            write_and_read_back(table.withColumn("shards", lit(num_shards)), location),
            num_shards,
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "DigestIndex":
        """Load an index written by an earlier run."""
        table = spark.read.parquet(folder)
        return cls(table, table.agg(F.max("shards")).first()[0] or 1)

    def entries(self) -> DataFrame:
        """Return the canonical ``doc_id`` for each ``digest``."""
        return self.table.select(inline(arrays_zip("winners", "digests"))).toDF(
            "doc_id", "digest"
        )

    def resolve(self, digests: DataFrame) -> DataFrame:
        """Look up materialized ``text_digests`` output and return the result described in ``exact_duplicates``."""
        # When the batch is much larger than the index, split each shard's lookups across several partitions.
        partitions_per_shard = max(
            1, math.ceil(digests.count() / (self.shards * SHARD_DIGESTS))
        )
        num_partitions = self.shards * partitions_per_shard
        shards = self.table.withColumn(
            "part",
            explode(sequence("shard", lit(num_partitions - 1), lit(self.shards))),
        )
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("group_size")
        )
        add_package_to_worker_path(digests.sparkSession)
        cogrouped = (
            groups.withColumn("part", _shard_id(num_partitions))
            .groupBy("part")
            .cogroup(shards.groupBy("part"))
        )

        keep_id = coalesce("winner", "first_id")
        return spread_join(
            digests,
            cogrouped.applyInArrow(_look_up_in_shard, _LOOKUP_SCHEMA),
            ["digest"],
            probe=digests,
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            "group_size",
            (keep_id == col("doc_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            isnotnull("winner").alias("in_history"),
        )


def exact_duplicates(
    documents: DataFrame, history: DigestIndex | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``in_history`` per document.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty. A text
    found in ``history`` keeps its canonical id from that index, and any other text uses its smallest id in the input.
    ``group_size`` counts input documents only. If ``history`` is omitted, it is built from the lower half of the id
    range, so the smallest id is always kept.

    Rows with a null id are dropped. Rows with the same id and normalised text count as one document.
    """
    digests = materialize(text_digests(documents))
    if history is None:
        min_id, max_id = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
        history = DigestIndex.build(
            digests.filter(col("doc_id") <= ((min_id or 0) + (max_id or 0)) // 2)
        )
    return history.resolve(digests)


def drop_exact_duplicates(
    documents: DataFrame, history: DigestIndex | None = None
) -> DataFrame:
    """Return one row, with all input columns, for each text that ``exact_duplicates`` keeps.

    If an id appears with several texts, it is kept only with those for which it is the canonical id.
    """
    return select_documents_by_keys(
        documents,
        exact_duplicates(documents, history).filter("kept"),
        text_sha256=_text_sha256(),
    )
