"""Group ids into duplicate clusters by computing the connected components of an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, least

from docketry.llm.batches import Batches, map_batches
from docketry.operators.graph import connected_components
from docketry.operators.skew import spread_join
from docketry.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, root bigint"
# This many edges take 8 MB. Up to this threshold, a single task is faster than the distributed algorithm.
LINKS_PER_TASK = 500_000


def min_reachable_nodes(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable over the undirected edges for each node from 0 to ``size`` - 1."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _contract_edges(batches: Batches) -> Batches:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edge_arrays:
        nodes, endpoint_indices = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        roots = nodes[min_reachable_nodes(len(nodes), *endpoint_indices.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _single_partition_roots(edges: DataFrame) -> DataFrame:
    return map_batches(edges.coalesce(1), _contract_edges, EDGE_SCHEMA)


def _distributed_roots(edges: DataFrame) -> DataFrame:
    """Compute component roots, pruning leaves before the distributed iterations.

    A *leaf* is a node whose only neighbour has a smaller id, and it inherits that neighbour's root. The input edges
    come from spanning forests, so most duplicates are leaves.
    """
    neighbours = edges.union(edges.select("root", "node")).groupBy("node")
    neighbour_bounds = neighbours.agg(
        F.min("root").alias("lowest"), F.max("root").alias("highest")
    )
    is_leaf = (col("lowest") == col("highest")) & (col("lowest") < col("node"))
    leaves = materialize(neighbour_bounds.filter(is_leaf).drop("highest"))
    inner_edges = materialize(
        spread_join(edges, leaves.select("node"), ["node"], "left_anti").distinct()
    )
    roots = (
        connected_components(inner_edges)
        if inner_edges.count() > LINKS_PER_TASK
        else materialize(_single_partition_roots(inner_edges))
    )
    leaf_roots = spread_join(
        leaves, roots.toDF("lowest", "root"), ["lowest"], "left", probe=leaves
    )
    return leaf_roots.select("node", coalesce("root", "lowest").alias("root")).union(
        roots
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` to its ``root``, the smallest id in its connected component.

    ``edges`` is an undirected edge list with two columns. Self-loops and edges with a null endpoint are ignored.
    """
    edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    edges = materialize(
        edges.select(
            greatest("one", "other").alias("node"), least("one", "other").alias("root")
        )
    )
    return materialize(
        _distributed_roots(edges)
        if edges.count() > LINKS_PER_TASK
        else _single_partition_roots(edges)
    )


def with_component_id(rows: DataFrame, id_column: str, roots: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept``. Rows with no match in ``roots`` use their own id and are marked ``kept``."""
    joined = rows.join(roots.toDF(id_column, "root"), id_column, "left")
    return joined.withColumns(
        {"component_id": coalesce("root", id_column), "kept": isnull("root")}
    ).drop("root")
