"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute one sketch per text and collapse exact duplicates.
2. Assign documents to LSH buckets by banding the sketches. Similar documents share many buckets, so each can skip its
   few largest ones, which tend to come from boilerplate. Buckets with the same minimum id (the *anchor*) form a
   candidate group, so a text is shuffled once per group rather than once per band.
3. Split groups into blocks of bounded size. Each block is verified on the full shingle sets and emits a spanning
   forest rather than all matching pairs.
4. In a multi-block group, verify the documents outside the largest connected component (the *strays*) against every
   block. Splitting therefore loses no candidates, and a huge group of near duplicates takes linear work.
5. If the strays span many blocks, first regroup the documents by rare shingles, which also loses no matches.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from docketry.llm.batches import map_groups, map_text_batches, matrix_to_list_array
from docketry.llm.components import (
    EDGE_SCHEMA,
    component_roots,
    min_reachable_nodes,
    with_component_id,
)
from docketry.llm.documents import select_documents_by_keys, select_texts
from docketry.llm.rare_shingles import rare_shingle_groups
from docketry.llm.shingles import count_shared_shingles, shingle_hashes
from docketry.llm.sketches import Banding
from docketry.operators.skew import spread_join
from docketry.sources.scratch import materialize

# Weight is a document's shingle count plus a fixed overhead, capping a block at about 3 MB of text or 1,024 documents.
BLOCK_WEIGHT = 1 << 19
DOCUMENT_WEIGHT = 1 << 9
# Each stray block costs one pass over its group. Above this limit, regrouping by shingle frequency is cheaper.
DIRECT_STRAY_BLOCKS = 4

# Bit flags for a block's kind. A block pair can only produce a new edge if the OR of their kinds has both bits set.
_STRAY, _LEADS = 1, 2
_BOTH, _KINDS = _STRAY | _LEADS, 4

_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
)


def _sketch_batch(
    shingle_words: int, banding: Banding, batch: pa.RecordBatch
) -> pa.RecordBatch:
    hashes, offsets = shingle_hashes(batch["text"], shingle_words)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": [sha256(text.as_buffer()).digest() for text in batch["text"]],
            "buckets": matrix_to_list_array(banding.buckets(hashes, offsets)),
        }
    )


def _candidate_group_members(
    unique_sketches: DataFrame, min_shared_buckets: int
) -> DataFrame:
    """Return ``anchor``, ``doc_id`` and ``weight``. Documents with ``min_shared_buckets`` in common share an anchor.

    All documents sort their buckets in the same order, smallest first. A pair's first shared bucket precedes its other
    shared buckets in both lists, so the last ``min_shared_buckets`` - 1 of each list can safely be dropped.
    """
    doc_buckets = unique_sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        count("*").alias("size"), F.min("doc_id").alias("anchor")
    )
    shared_buckets = spread_join(
        doc_buckets, bucket_stats.filter(col("size") > 1), ["bucket"]
    )
    ranked = shared_buckets.groupBy("doc_id").agg(
        (F.max("n_shingles") + DOCUMENT_WEIGHT).alias("weight"),
        sort_array(collect_list(struct("size", "bucket", "anchor")))["anchor"].alias(
            "anchors"
        ),
    )
    prefix = F.slice(
        "anchors", 1, greatest(size("anchors") - (min_shared_buckets - 1), lit(0))
    )
    return ranked.select(
        explode(array_distinct(prefix)).alias("anchor"), "doc_id", "weight"
    )


def _block_count(weight: Column) -> Column:
    return ceil(weight / BLOCK_WEIGHT)


def _block_id(num_blocks: Column | str) -> Column:
    return pmod(xxhash64("anchor", "doc_id"), num_blocks)


def _intra_block_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign one ``tile`` per block, replicating the group's pivot document to each to connect their components."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    block_ids = when(col("doc_id") == col("pivot"), all_blocks).otherwise(
        array(_block_id("blocks"))
    )
    return spread_join(members, groups, ["anchor"]).select(
        "doc_id", "anchor", explode(block_ids).alias("tile")
    )


def _multi_component_groups(members: DataFrame) -> DataFrame:
    """Return the ``largest`` component and the number of ``blocks`` per kind for each multi-component group."""
    weight = col("weight")
    leads = col("leads").cast("int")
    components = members.groupBy("anchor", "component_id").agg(
        F.sum(weight).alias("weight"),
        F.sum(weight * (1 - leads)).alias("following"),
        F.sum(weight * leads).alias("leading"),
    )
    largest = F.max(struct("weight", "component_id", "following", "leading"))
    kind_weights = (
        part
        for name in ("following", "leading")
        for part in (largest[name], F.sum(name) - largest[name])
    )
    groups = components.groupBy("anchor").agg(
        count("*").alias("classes"),
        largest["component_id"].alias("largest"),
        array(*map(_block_count, kind_weights)).alias("blocks"),
    )
    return groups.filter(col("classes") > 1)


def _cross_block_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign one tile to each pair of blocks that together contain a stray and a leading document."""
    is_stray = col("component_id") != col("largest")
    blocks = col("blocks")
    kind = is_stray.cast("int") * _STRAY + col("leads").cast("int") * _LEADS

    def get_partner_blocks(other_kind: int) -> Column:
        should_compare = (kind.bitwiseOR(other_kind) == _BOTH) & (
            blocks[other_kind] > 0
        )
        return when(
            should_compare,
            sequence(lit(other_kind), blocks[other_kind] * _KINDS - 1, lit(_KINDS)),
        ).otherwise(array())

    block = (_block_id(get(blocks, kind)) * _KINDS + kind).alias("block")
    partner = explode(concat(*map(get_partner_blocks, range(_KINDS)))).alias("partner")
    block_pairs = spread_join(members, groups, ["anchor"], probe=members).select(
        "doc_id", "anchor", block, partner
    )
    return block_pairs.select(
        "doc_id", "anchor", sort_array(array("block", "partner")).alias("tile")
    )


def _remaining_tiles(
    members: DataFrame, roots: DataFrame, texts: DataFrame, **similarity_args
) -> Iterator[DataFrame]:
    """Yield the tiles left to verify in multi-block groups, given the ``roots`` from the intra-block pass."""
    members = materialize(
        with_component_id(members, "doc_id", roots).withColumn("leads", lit(True))
    )
    unresolved = materialize(_multi_component_groups(members))
    needs_regrouping = col("blocks")[_BOTH] > DIRECT_STRAY_BLOCKS
    if not (direct_groups := unresolved.filter(~needs_regrouping)).isEmpty():
        yield _cross_block_tiles(members, direct_groups)
    if not (oversized_groups := unresolved.filter(needs_regrouping)).isEmpty():
        to_regroup = spread_join(
            members,
            oversized_groups.select("anchor"),
            ["anchor"],
            "left_semi",
            probe=members,
        )
        shingle_groups = rare_shingle_groups(
            texts.join(to_regroup, "doc_id", "left_semi"), **similarity_args
        )
        weighted = shingle_groups.withColumn(
            "weight", col("n_shingles") + DOCUMENT_WEIGHT
        )
        regrouped = materialize(with_component_id(weighted, "doc_id", roots))
        yield _cross_block_tiles(regrouped, _multi_component_groups(regrouped))


def _verified_links(
    tiles: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        overlaps = count_shared_shingles(tile["text"].combine_chunks(), shingle_words)
        union_sizes = overlaps.diagonal()[:, None] + overlaps.diagonal() - overlaps
        adjacency = np.triu(
            overlaps * threshold.denominator >= union_sizes * threshold.numerator, 1
        )
        roots = ids[min_reachable_nodes(len(ids), *np.nonzero(adjacency))]
        return pa.table({"node": ids[ids != roots], "root": roots[ids != roots]})

    return map_groups(
        tiles.join(texts, "doc_id"), ["anchor", "tile"], verify_tile, EDGE_SCHEMA
    )


def near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    banding: Banding = Banding(),
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``, compared using
    integer arithmetic. ``component_id`` is the minimum id in the connected component, and that document is kept.
    There are no false positives. A pair exactly at the threshold is missed with the banding's ``miss_chance``, and
    more similar pairs are missed far less often.

    Null, empty or blank texts have no shingles and never match. Rows with a null id are dropped. Rows that share an id
    are treated as one document, with the matches of all their texts and the largest shingle count.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    min_shared_buckets = banding.sure_agreements(threshold)
    rows = select_texts(documents).filter(isnotnull("doc_id"))
    sketches = materialize(
        map_text_batches(
            rows, partial(_sketch_batch, shingle_words, banding), _SKETCH_SCHEMA
        )
    )

    non_empty = sketches.filter(col("n_shingles") > 0)
    unique_sketches = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("n_shingles", "buckets")),
    )
    digest_roots = unique_sketches.filter(col("copies") > 1).select(
        "digest", col("doc_id").alias("root")
    )
    exact_edges = spread_join(
        non_empty.select("digest", "doc_id"), digest_roots, ["digest"]
    ).select("doc_id", "root")

    members = materialize(_candidate_group_members(unique_sketches, min_shared_buckets))
    groups = members.groupBy("anchor").agg(
        count("*").alias("size"),
        F.min("doc_id").alias("pivot"),
        _block_count(F.sum("weight")).alias("blocks"),
    )
    groups = materialize(groups.filter(col("size") > 1))
    texts = materialize(rows.join(members, "doc_id", "left_semi").distinct())
    similarity_args = {
        "shingle_words": shingle_words,
        "threshold": Fraction(threshold).limit_denominator(1_000_000),
    }
    verify_tiles = partial(_verified_links, texts=texts, **similarity_args)

    roots = component_roots(
        verify_tiles(_intra_block_tiles(members, groups)).union(exact_edges)
    )
    if not (split_groups := groups.filter(col("blocks") > 1)).isEmpty():
        for tiles in _remaining_tiles(
            members.join(split_groups, "anchor", "left_semi"),
            roots,
            texts,
            **similarity_args,
        ):
            roots = component_roots(verify_tiles(tiles).union(roots))
    return with_component_id(
        sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")),
        "doc_id",
        roots,
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, **options
) -> DataFrame:
    """Return one row, with all its columns, for each document that ``near_duplicates`` keeps."""
    return select_documents_by_keys(
        documents, near_duplicates(documents, threshold, **options).filter("kept")
    )
