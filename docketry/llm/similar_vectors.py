"""Cluster near-duplicate embeddings with an exact epsilon grid order join (Böhm et al., SIGMOD 2001).

For unit vectors, a cosine threshold is equivalent to a Euclidean distance, epsilon. Vectors are sorted by their cell
in an epsilon-wide grid over the top principal axes, and the sorted sequence is split into a tree of intervals whose
leaves are blocks. Starting from a self-join of the whole sequence, each level refines the remaining candidate pairs.
An interval pair is pruned if its bounding boxes are too far apart, and counted without pairwise comparisons if they
prove it fully linked, which keeps large dense clusters cheap. Tasks join the remaining block pairs in the same way.

Pruning is effective when a few axes explain most of the variance. If vectors are spread evenly over many dimensions,
little can be pruned, and the work is quadratic in the number of vectors per label, split across fixed-size tasks.
"""

import math
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    when,
)

from docketry.llm.batches import Batches, map_batches, map_groups, matrix_to_list_array
from docketry.llm.components import component_roots, with_component_id
from docketry.llm.grid_join import join_blocks, normalize_vectors
from docketry.operators.numbering import number_rows
from docketry.operators.skew import spread_join
from docketry.sources.scratch import materialize

# Number of child intervals per interval.
FANOUT = 8
# PCA uses at most this many leading dimensions, which caps the covariance matrix size. Results are unaffected.
MAX_COVARIANCE_WIDTH = 1024
# Rounding margin on distance bounds, so that borderline pairs are decided only by cosine similarity.
TOLERANCE = 1e-6


def _pad_vectors(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, [(0, 0), (0, max(0, width - vectors.shape[1]))])


def _sum_moments(width: int, batches: Batches) -> Batches:
    moments = np.zeros((width + 1, width + 1))
    for batch in batches:
        vectors = _pad_vectors(normalize_vectors(batch["embedding"]), width)[:, :width]
        augmented = np.column_stack([vectors, np.ones(len(vectors))])
        moments += augmented.T @ augmented
    cells = np.flatnonzero(np.tril(moments))
    yield pa.record_batch({"cell": cells, "moment": moments.ravel()[cells]})


def _principal_axes(
    vectors: DataFrame, width: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of the normalized vectors and their top ``count`` principal axes as matrix columns."""
    cells = map_batches(
        vectors.select("embedding"),
        partial(_sum_moments, width),
        "cell bigint, moment double",
    )
    cells = cells.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.ravel()[cells["cell"].to_numpy()] = cells["moment"].to_numpy()
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    _, axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean), UPLO="L")
    return mean, axes[:, ::-1][:, :count]


def _project(mean: np.ndarray, axes: np.ndarray, batches: Batches) -> Batches:
    """Add a ``point`` column holding the projection onto ``axes``, followed by the norm of the residual."""
    for batch in batches:
        centered = _pad_vectors(normalize_vectors(batch["embedding"]), len(mean))
        centered[:, : len(mean)] -= mean
        coordinates = centered[:, : len(mean)] @ axes
        centered[:, : len(mean)] -= coordinates @ axes.T
        yield batch.append_column(
            "point",
            matrix_to_list_array(
                np.column_stack([coordinates, np.linalg.norm(centered, axis=1)])
            ),
        )


def _interval_bounding_boxes(
    sorted_vectors: DataFrame, num_levels: int, num_dims: int
) -> DataFrame:
    """Compute each interval's bounding ``box`` and summary stats, keyed by ``span`` (in blocks) and ``first`` block."""

    def box_corner(agg_func) -> Column:
        return array(*(agg_func(col("point")[i]) for i in range(num_dims)))

    box = struct(
        box_corner(F.min).alias("low"),
        box_corner(F.max).alias("high"),
        F.min("group").alias("first_group"),
        F.max("group").alias("last_group"),
        F.sum("copies").alias("copies"),
        F.min("vec_id").alias("root"),
    )
    spans = explode(lit([FANOUT**level for level in range(num_levels)]))
    first_block = (col("block") - col("block") % col("span")).alias("first")
    return (
        sorted_vectors.withColumn("span", spans)
        .groupBy("span", first_block)
        .agg(box.alias("box"))
    )


def _refine_interval_pairs(
    pairs: DataFrame, intervals: DataFrame, span: int, num_dims: int, epsilon: float
) -> DataFrame:
    """Split interval pairs into child pairs of ``span`` blocks, prune distant ones, and flag ``all_linked`` ones."""
    for side in ("one", "other"):
        child_starts = explode(
            sequence(col(side), col(side) + (FANOUT - 1) * span, lit(span))
        )
        boxes = (
            intervals.filter(col("span") == span)
            .select("first", "box")
            .toDF(side, f"{side}_box")
        )
        pairs = pairs.withColumn(side, child_starts).join(boxes, side)
    left, right = col("one_box"), col("other_box")

    def l2_norm(components: list[Column]) -> Column:
        return sqrt(reduce(add, (F.pow(component, 2) for component in components)))

    axes = range(num_dims)
    gaps = [
        greatest(
            left["low"][i] - right["high"][i], right["low"][i] - left["high"][i], lit(0)
        )
        for i in axes
    ]
    extents = [
        greatest(left["high"][i] - right["low"][i], right["high"][i] - left["low"][i])
        for i in axes
    ]
    # Two residuals may point in opposite directions, so the upper bound is the sum of their norms.
    extents[-1] = left["high"][num_dims - 1] + right["high"][num_dims - 1]
    is_candidate = (col("one") <= col("other")) & (
        right["first_group"] <= left["last_group"]
    )
    all_linked = (left["first_group"] == right["last_group"]) & (
        l2_norm(extents) < epsilon - TOLERANCE
    )
    return pairs.filter(
        is_candidate & (l2_norm(gaps) <= epsilon + TOLERANCE)
    ).withColumns({"span": lit(span), "all_linked": all_linked})


def _summarize_fully_linked_pairs(
    pairs: DataFrame, sorted_vectors: DataFrame
) -> DataFrame:
    """Return the equivalent of ``join_blocks`` output for fully linked pairs, using per-interval aggregates."""
    is_self = col("one") == col("other")
    root = least("one_box.root", "other_box.root")
    directed_pairs = pairs.select(
        "span", "one", "other_box.copies", root, is_self
    ).union(
        pairs.filter(~is_self).select("span", "other", "one_box.copies", root, is_self)
    )
    intervals = directed_pairs.toDF("span", "first", "reach", "root", "is_self")
    aggs = [
        F.sum("reach").alias("reach"),
        F.min("root").alias("root"),
        F.max("is_self").alias("is_self"),
    ]
    blocks = explode(sequence("first", col("first") + col("span") - 1))
    by_block = intervals.groupBy("span", "first").agg(*aggs).withColumn("block", blocks)
    self_count = when(col("is_self"), col("copies")).otherwise(0)
    members = sorted_vectors.join(by_block, "block").select(
        "vec_id", col("reach") - self_count, "root"
    )
    return members.union(pairs.select("one_box.root", lit(0), "other_box.root"))


def _similarity_edges(
    distinct: DataFrame, min_cosine: float, axes: int, block_size: int
) -> DataFrame:
    """Run a similarity self-join on distinct vectors and return ``vec_id``, ``reach`` and ``root`` rows.

    Summing ``reach`` gives each vector's link count, and the ``vec_id``-``root`` edges preserve connectivity.
    """
    epsilon = math.sqrt(2 - 2 * min_cosine)
    num_vectors, max_dims = distinct.agg(F.count("*"), F.max(size("embedding"))).first()
    width = min(max_dims or 1, MAX_COVARIANCE_WIDTH)
    axes, num_levels = min(axes, width), 1
    while FANOUT**num_levels * block_size < num_vectors:
        num_levels += 1

    project = partial(_project, *_principal_axes(distinct, width, axes))
    projected = map_batches(
        distinct, project, f"{distinct.schema.toDDL()}, point array<double>"
    )
    cells = [floor(col("point")[i] / (epsilon + TOLERANCE)) for i in range(axes)]
    sorted_vectors = number_rows(
        projected, ["group", *cells, col("point")[axes], "vec_id"], "position"
    )
    sorted_vectors = sorted_vectors.withColumn(
        "block", expr(f"(position - 1) div {block_size}")
    )
    intervals = materialize(
        _interval_bounding_boxes(sorted_vectors, num_levels, axes + 1)
    )

    pairs = distinct.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS one", "id AS other"
    )
    fully_linked = []
    for level in reversed(range(num_levels)):
        candidates = materialize(
            _refine_interval_pairs(pairs, intervals, FANOUT**level, axes + 1, epsilon)
        )
        fully_linked.append(candidates.filter("all_linked"))
        pairs = candidates.filter(~col("all_linked")).select("one", "other")

    def join_tile(tile: pa.Table) -> pa.Table:
        return join_blocks(tile, min_cosine, epsilon + TOLERANCE)

    tiles = sorted_vectors.join(
        pairs.withColumn("block", explode(array_distinct(array("one", "other")))),
        "block",
    )
    edges = map_groups(
        tiles, ["one", "other"], join_tile, "vec_id bigint, reach bigint, root bigint"
    )
    fully_linked = reduce(DataFrame.union, fully_linked)
    return (
        edges
        if fully_linked.isEmpty()
        else edges.union(_summarize_fully_linked_pairs(fully_linked, sorted_vectors))
    )


def similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    *,
    axes: int = 8,
    block_size: int = 2048,
) -> DataFrame:
    """Cluster ``vec_id, embedding, label`` rows and return ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they have the same label and dimension and their double-precision cosine similarity is
    at least ``min_cosine``. All such links are found. ``n_links`` is a vector's number of direct links,
    ``component_id`` is the smallest id in its connected component, and ``kept`` marks the vector with that id.
    Identical vectors are deduplicated before comparison.

    A vector has no links if its label is null, or if it is null, empty, all zeros or has a null or non-finite
    element. Rows with a null id are dropped. For duplicate ids, the smallest valid vector is used.
    """
    if not -1 <= min_cosine <= 1 or axes < 1 or block_size < 1:
        raise ValueError(
            "the cosine must lie in [-1, 1], and axes and block_size must be positive"
        )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )
    group = concat_ws(":", size("embedding"), col("label").cast("string"))
    vector = when(is_valid, struct(group.alias("group"), "embedding"))
    vectors = embeddings.select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    ).filter(isnotnull("vec_id"))
    vectors = materialize(
        vectors.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .select("vec_id", "vector.*")
    )

    valid = vectors.filter(isnotnull("group"))
    keys = ["group", "embedding"]
    distinct = materialize(
        valid.groupBy(*keys).agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
        )
    )
    edges = materialize(_similarity_edges(distinct, min_cosine, axes, block_size))
    duplicate_counts = distinct.select("vec_id", col("copies") - 1)
    link_counts = (
        edges.select("vec_id", "reach")
        .union(duplicate_counts)
        .groupBy("vec_id")
        .agg(F.sum("reach").alias("n_links"))
    )
    components = with_component_id(
        link_counts, "vec_id", component_roots(edges.select("vec_id", "root"))
    )
    linked = distinct.join(components.filter(col("n_links") > 0), "vec_id").select(
        *keys, "n_links", "component_id"
    )

    component_id = coalesce("component_id", "vec_id")
    invalid = vectors.filter(isnull("group"))
    return (
        spread_join(valid, linked, keys, "left", probe=valid)
        .unionByName(invalid, allowMissingColumns=True)
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )
    )
