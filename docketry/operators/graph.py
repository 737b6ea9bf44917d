"""Reachability and connected components, with an iteration count logarithmic in the graph's depth.

Each iteration is materialized to a scratch table, so query plans stay small and losing an executor costs at most one
iteration. Superseded tables are deleted immediately.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from docketry.operators.skew import spread_join
from docketry.sources.catalog import read_folders
from docketry.sources.scratch import new_scratch_folder, make_iterative_materializer

# Number of iterations after which the breadth-first search doubles its stride (hops per iteration).
PASSES_PER_STRIDE = 12


def _single_hop_paths(edges: DataFrame) -> DataFrame:
    return edges.toDF("source", "target").dropna().distinct().withColumn("hops", lit(1))


def _extend_paths(paths: DataFrame, length: int, extensions: DataFrame) -> DataFrame:
    """Extend each path of exactly ``length`` hops with every path in ``extensions`` that starts at its target."""
    prefixes = paths.filter(col("hops") == length).select(
        "source", col("target").alias("via")
    )
    suffixes = extensions.select(
        col("source").alias("via"), "target", (col("hops") + length).alias("hops")
    )
    return spread_join(prefixes, suffixes, ["via"], probe=prefixes).drop("via")


def _shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("source", "target").agg(F.min("hops").alias("hops"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and the minimum ``hops`` for every reachable pair in a directed graph.

    ``edges`` has two columns, source and target. A node is its own target only if it is on a cycle. Each iteration
    doubles the search depth: a longer shortest path is a path of exactly the current depth followed by a known
    path, so a tree produces no duplicate pairs.
    """
    checkpoint = make_iterative_materializer()
    paths = checkpoint(_single_hop_paths(edges))
    depth = 1
    while not paths.filter(col("hops") == depth).isEmpty():
        paths = checkpoint(
            _shortest_paths(paths.union(_extend_paths(paths, depth, paths)))
        )
        depth = 2 * depth
    return paths


def find_reachable_nodes(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and the minimum ``hops`` for each node reachable from a source's seed nodes.

    Seed nodes are at 0 hops. Each iteration of this breadth-first search writes only newly discovered pairs, so a
    shallow graph needs no more storage than the result. The hops per iteration increase as the search goes on.
    """
    spark = edges.sparkSession
    scratch_dir = new_scratch_folder(edges.sparkSession)
    checkpoint = make_iterative_materializer()
    paths = checkpoint(_single_hop_paths(edges))
    stride = 1
    depth = 0
    frontier = _single_hop_paths(seeds).withColumn("hops", lit(0))
    for iteration in count(1):
        frontier.write.parquet(f"{scratch_dir}/{iteration}")
        visited = read_folders(
            spark, [f"{scratch_dir}/{i + 1}" for i in range(iteration)], frontier.schema
        )
        if visited.filter(col("hops") == depth).isEmpty():
            return visited
        if iteration % PASSES_PER_STRIDE == 0:
            paths = checkpoint(
                _shortest_paths(paths.union(_extend_paths(paths, stride, paths)))
            )
            stride = 2 * stride
        frontier = _shortest_paths(_extend_paths(visited, depth, paths)).join(
            visited, ["source", "target"], "left_anti"
        )
        depth += stride


def _lowest_neighbours(edges: DataFrame, node: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest")).toDF(node, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour. A large component's root is a hot key."""
    return spread_join(
        edges, _lowest_neighbours(edges, "low"), ["low"], "left", probe=edges
    ).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other lower neighbours to that minimum."""
    is_rewired = col("low") != col("lowest")
    return spread_join(edges, _lowest_neighbours(edges, "high"), ["high"]).select(
        when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | is_rewired).alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` has two columns and is undirected. Implements the alternating star contraction of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never grows, and a
    node's neighbours are only aggregated, never collected into a list.
    """
    edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    checkpoint = make_iterative_materializer()
    graph = checkpoint(
        edges.select(
            greatest("one", "other").alias("high"), least("one", "other").alias("low")
        )
    )
    while True:
        graph = checkpoint(
            _small_star(_large_star(graph))
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        if graph.filter("moved").isEmpty():
            return graph.select(col("high").alias("node"), col("low").alias("root"))
