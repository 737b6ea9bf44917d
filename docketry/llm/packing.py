"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are hashed into groups of a few megabytes. One task tokenizes and packs a whole group, so the text is shuffled
once and token ids are never shuffled. Only the last few sequences of a group have significant padding.
"""

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from docketry.llm.batches import (
    binary_array,
    lengths_to_offsets,
    list_array,
    map_groups,
    concat_ranges,
)
from docketry.llm.documents import select_texts
from docketry.llm.tokenizing import (
    ENCODE_BYTES,
    END_ID,
    read_tokenizer_json,
    worker_encoder,
)
from docketry.operators.skew import HotKeys
from docketry.session import get_shuffle_partitions

SEQUENCE_SCHEMA = """
    sequence_id bigint, n_tokens bigint, ids binary,
    pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>
"""
# Fixed per-row overhead, so that empty texts also count towards the group size.
_ROW_BYTES = 64
# A group that exceeds its target size by this factor, by chance or through duplicate rows, is packed in chunks.
_OVERSIZE_FACTOR = 3


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin with enough space. Return the bin indices and in-bin offsets.

    Uses a tournament tree whose leaves hold each bin's free space and whose internal nodes hold the maximum of their
    children. One top-down traversal finds the bin and one bottom-up traversal updates the tree.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch["text"].nbytes + _ROW_BYTES * batch.num_rows
        if buffered_bytes >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


@dataclass(frozen=True)
class _Packer:
    definition: str
    capacity: int
    end_id: int
    pad_id: int

    def pack(self, rows: pa.Table) -> pa.RecordBatch:
        """Pack one group into sequences, without ``sequence_id``. The result is independent of input row order."""
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids, doc_offsets = worker_encoder(self.definition).encode(
            rows["text"].combine_chunks(), self.end_id
        )
        doc_tokens = np.diff(doc_offsets)
        piece_counts = -(-doc_tokens // self.capacity)
        doc_indices, starts = (
            np.repeat(np.arange(rows.num_rows), piece_counts),
            concat_ranges(0, piece_counts) * self.capacity,
        )
        lengths = np.minimum(doc_tokens[doc_indices] - starts, self.capacity)

        length_order = np.argsort(-lengths, kind="stable")
        bins, offsets = map(
            np.array, first_fit(lengths[length_order].tolist(), self.capacity)
        )
        bin_order = np.argsort(bins, kind="stable")
        bins = bins[bin_order]
        offsets = offsets[bin_order]
        doc_indices, starts, lengths = (
            values[length_order[bin_order]] for values in (doc_indices, starts, lengths)
        )

        n_tokens = np.bincount(bins, lengths).astype(np.int64)
        sequence_offsets = lengths_to_offsets(
            np.where(n_tokens & (n_tokens - 1), self.capacity, n_tokens)
        )
        packed = np.full(sequence_offsets[-1], self.pad_id, "<u4")
        for source, target, length in zip(
            doc_offsets[doc_indices] + starts, sequence_offsets[bins] + offsets, lengths
        ):
            packed[target : target + length] = token_ids[source : source + length]
        pieces = pa.StructArray.from_arrays(
            [
                rows["doc_id"].take(doc_indices).combine_chunks(),
                starts,
                lengths,
                doc_tokens[doc_indices],
                offsets,
            ],
            ["doc_id", "start", "length", "doc_tokens", "offset"],
        )
        return pa.record_batch(
            {
                "n_tokens": n_tokens,
                "ids": binary_array(packed, packed.itemsize * sequence_offsets),
                "pieces": list_array(pieces, lengths_to_offsets(np.bincount(bins))),
            }
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | os.PathLike,
    capacity: int = 4096,
    *,
    end_id: int = END_ID,
    pad_id: int = 0,
    group_bytes: int = ENCODE_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sequence: a unique ``sequence_id``, ``n_tokens`` before padding, ``ids`` and ``pieces``.

    Each document is tokenized and terminated with ``end_id``. Only documents longer than ``capacity`` are split, into
    full sequences plus a remainder. ``ids`` holds little-endian uint32 token ids, padded to ``capacity`` unless their
    count is a power of two. Each piece records its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, and its ``offset`` in the sequence.

    Every row is packed, including duplicates and rows with a null id. A null or empty text produces only ``end_id``.
    Pieces of equal length are placed in ``doc_id`` order.
    """
    if capacity < 1 or group_bytes < 1:
        raise ValueError("capacity and group_bytes must be positive")
    packer = _Packer(read_tokenizer_json(tokenizer_file), capacity, end_id, pad_id)
    rows = select_texts(documents)
    total_bytes = documents.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)
    ).first()[0]
    num_groups = math.ceil((total_bytes or 1) / group_bytes)

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_emitted = 0
        for chunk in _chunk_batches(batches, _OVERSIZE_FACTOR * group_bytes):
            sequences = packer.pack(chunk)
            sequence_ids = (
                num_emitted + np.arange(sequences.num_rows)
            ) * num_groups + chunk["group"][0].as_py()
            num_emitted += sequences.num_rows
            yield sequences.add_column(0, "sequence_id", pa.array(sequence_ids))

    # Salt hot keys with the partition id, since nothing else distinguishes duplicate rows.
    hot_keys = HotKeys.find(rows, ["doc_id"])
    salt = when(hot_keys.is_hot, spark_partition_id()) if hot_keys else lit(None)
    group_id = pmod(xxhash64(lit(seed), "doc_id", "text", salt), lit(num_groups)).cast(
        "int"
    )
    # Assign groups round-robin: they are equally sized and each task gets only a few, so hashing would cause skew.
    num_partitions = min(num_groups, get_shuffle_partitions(documents.sparkSession))
    return map_groups(
        rows.withColumn("group", group_id).repartitionById(num_partitions, "group"),
        ["group"],
        pack_group,
        SEQUENCE_SCHEMA,
    )
