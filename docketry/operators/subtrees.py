"""Roll-ups over each node's descendants in a graph that is nearly a forest, without a full transitive closure.

A *junction* is a node with multiple parents, and a node's *patch* is the subtree it reaches without entering a junction.
Patches of different junctions are disjoint, so a node's descendants are its own patch plus the patches of all reachable
junctions. Each patch is aggregated once, regardless of how many ancestors it has.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    sha2,
    sort_array,
    to_json,
    when,
)

from docketry.operators.graph import find_reachable_nodes, shortest_paths
from docketry.operators.skew import spread_join
from docketry.sources.scratch import materialize


@dataclass(frozen=True)
class Subtrees:
    """Distances in ``hops`` from each ``node`` to every ``member`` of its patch and every reachable ``junction``."""

    patches: DataFrame
    reached: DataFrame
    # Nodes that can reach the junction whose patch contains them, with their ``depth`` in it. That patch includes their own.
    looped: DataFrame
    on_cycles: DataFrame

    @classmethod
    def of(cls, nodes: DataFrame, edges: DataFrame) -> "Subtrees":
        """Build from a single-column DataFrame of distinct nodes and the (parent, child) edges between them."""
        edges = materialize(edges.toDF("member", "junction").distinct())
        junctions = (
            edges.groupBy("junction")
            .count()
            .filter(col("count") > 1)
            .select("junction")
        )
        tree_edges, junction_edges = (
            spread_join(edges, junctions, ["junction"], how)
            for how in ("left_anti", "left_semi")
        )
        tree_paths = shortest_paths(tree_edges).toDF("node", "member", "hops")
        is_other_node = col("node") != col("member")
        patches = materialize(
            tree_paths.filter(is_other_node).union(
                nodes.toDF("node").select("node", "node", lit(0))
            )
        )

        patch_exits = spread_join(
            junction_edges, patches, ["member"], probe=edges
        ).groupBy("node", "junction")
        patch_exits = materialize(patch_exits.agg((F.min("hops") + 1).alias("hops")))
        # From each junction, traverse only edges that are on a path to a junction.
        pruned_edges = spread_join(
            edges,
            patch_exits.select("node").union(junctions).toDF("junction"),
            ["junction"],
            "left_semi",
        )
        paths = find_reachable_nodes(
            junctions.select("junction", "junction"), pruned_edges
        ).toDF("gate", "junction", "further")
        paths = spread_join(paths, junctions, ["junction"], "left_semi")
        reachable = spread_join(
            patch_exits.withColumnRenamed("junction", "gate"), paths, ["gate"]
        ).groupBy("node", "junction")
        reachable = materialize(
            reachable.agg(F.min(col("hops") + col("further")).alias("hops"))
        )

        cycle_nodes = materialize(
            reachable.join(
                patches.toDF("junction", "node", "depth"), ["node", "junction"]
            )
        )
        return cls(
            patches,
            reachable,
            cycle_nodes,
            tree_paths.filter(~is_other_node)
            .select("node")
            .union(cycle_nodes.select("node")),
        )

    def shapes(self) -> DataFrame:
        """Return the descendant count (``others``), maximum shortest-path length (``height``) and ``in_cycle`` per ``node``."""
        level_counts = materialize(self.patches.groupBy("node", "hops").count())
        patch_stats = level_counts.groupBy("node").agg(
            F.sum("count").alias("size"), F.max("hops").alias("height")
        )
        downstream_df = self.reached.join(
            self.looped, ["node", "junction"], "left_anti"
        )
        downstream_df = spread_join(
            downstream_df,
            patch_stats.withColumnRenamed("node", "junction"),
            ["junction"],
            probe=self.reached,
        )

        # When a cycle leads back to a node's enclosing patch, exclude the node's own patch to avoid double counting.
        cycle_df = spread_join(
            self.looped,
            level_counts.toDF("junction", "height", "size"),
            ["junction"],
            probe=self.looped,
        )
        cycle_df = cycle_df.withColumn("level", col("height") - col("depth"))
        cycle_df = cycle_df.join(
            level_counts.toDF("node", "level", "own"), ["node", "level"], "left"
        ).fillna(0, "own")
        cycle_df = cycle_df.withColumn("size", col("size") - col("own")).filter(
            col("size") > 0
        )

        partials = patch_stats.withColumn("in_cycle", lit(False))
        for stats_df in (downstream_df, cycle_df):
            partials = partials.union(
                stats_df.select("node", "size", col("hops") + col("height"), lit(False))
            )
        partials = partials.union(
            self.on_cycles.select("node", lit(0), lit(0), lit(True))
        )
        max_exprs = (F.max(name).alias(name) for name in ("height", "in_cycle"))
        return partials.groupBy("node").agg(
            (F.sum("size") - 1).alias("others"), *max_exprs
        )

    def distinct_counts(self, values: DataFrame) -> DataFrame:
        """Count the ``distinct_values`` at or below each ``node`` from (node, value) rows, omitting nodes with none.

        Most values belong to a single node, so only their counts are propagated to ancestors. *Shared* values are
        propagated individually within patches, and across patches in cohorts that occur in the same junctions' patches.
        """
        values = materialize(values.toDF("member", "value").dropna().distinct())
        shared_values = (
            values.groupBy("value")
            .count()
            .filter(col("count") > 1)
            .selectExpr("value", "value AS shared")
        )
        counts = (
            spread_join(values, shared_values, ["value"], "left", probe=values)
            .groupBy("member", "shared")
            .count()
        )
        distinct_count = (
            when(isnull("shared"), F.sum("count")).otherwise(1).alias("amount")
        )
        patch_counts = (
            spread_join(counts, self.patches, ["member"], probe=values)
            .groupBy("node", "shared")
            .agg(distinct_count)
        )
        patch_counts = materialize(patch_counts)

        junctions = self.reached.select("junction").distinct()
        junction_counts = spread_join(
            patch_counts.withColumnRenamed("node", "junction"),
            junctions,
            ["junction"],
            "left_semi",
        )
        value_junctions = junction_counts.filter(isnotnull("shared")).select(
            "shared", "junction"
        )
        junction_sets = value_junctions.groupBy("shared").agg(
            sort_array(collect_list("junction")).alias("homes")
        )
        unshared_counts = junction_counts.filter(isnull("shared")).select(
            array("junction").alias("homes"), "amount"
        )
        cohorts = (
            unshared_counts.union(junction_sets.select("homes", lit(1)))
            .groupBy("homes")
            .agg(F.sum("amount").alias("amount"))
        )
        cohorts = cohorts.withColumn("cohort", sha2(to_json("homes"), 256))
        cohorts = cohorts.select("cohort", "amount", explode("homes").alias("junction"))
        downstream_counts = spread_join(
            self.reached, cohorts, ["junction"], probe=self.reached
        )
        downstream_counts = (
            downstream_counts.select("node", "cohort", "amount")
            .distinct()
            .drop("cohort")
        )

        duplicates = spread_join(patch_counts, value_junctions, ["shared"]).join(
            self.reached, ["node", "junction"], "left_semi"
        )
        local_counts = patch_counts.join(duplicates, ["node", "shared"], "left_anti")
        local_counts = spread_join(
            local_counts, self.looped.select("node"), ["node"], "left_anti"
        ).select("node", "amount")
        return (
            local_counts.union(downstream_counts)
            .groupBy("node")
            .agg(F.sum("amount").alias("distinct_values"))
        )
