"""Tests for the graph operators against a reference breadth-first search."""

import random
from collections import defaultdict
from itertools import count, pairwise
from pathlib import Path

import pytest

from docketry.operators import graph
from docketry.operators.graph import (
    connected_components,
    find_reachable_nodes,
    shortest_paths,
)
from docketry.operators.subtrees import Subtrees
from docketry.sources import scratch
from tests.support import assert_rows_equal, make_df


def reference_distances(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    for start in list(adjacency):
        visited, frontier = set(), {start}
        for hops in count(1):
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
            if not frontier:
                break
            visited |= frontier
            yield from ((start, node, hops) for node in frontier)


def make_shuffled_chain(length):
    return list(pairwise(random.Random(0).sample(range(length), length)))


def make_random_graph(seed):
    rng = random.Random(seed)
    return [(rng.randrange(60), rng.randrange(60)) for _ in range(55)]


GRAPHS = {
    "nothing": [],
    "loop and cycle": [(1, 1), (2, 3), (3, 4), (4, 2), (4, 5), (4, 5)],
    "shortcut": [(1, 2), (2, 3), (3, 4), (4, 5), (1, 4)],
    "star": [(99, leaf) for leaf in range(99)],
    "tangle": make_random_graph(0),
    "other tangle": make_random_graph(1),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_shortest_paths(spark, name):
    edges_df = make_df(spark, "a int, b int", [*GRAPHS[name], (None, 1), (1, None)])
    assert_rows_equal(shortest_paths(edges_df), reference_distances(GRAPHS[name]))


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components(spark, name):
    roots = {}
    for node, target, _ in reference_distances(
        [*GRAPHS[name], *((b, a) for a, b in GRAPHS[name])]
    ):
        roots[node] = min(roots.get(node, node), target)
    edges_df = make_df(spark, "a int, b int", [*GRAPHS[name], (None, 1)])
    assert_rows_equal(
        connected_components(edges_df),
        [(node, root) for node, root in roots.items() if node != root],
    )


@pytest.mark.parametrize(
    ("operator", "rows"),
    [(shortest_paths, 300 * 299 // 2), (connected_components, 299)],
)
def test_long_chain_converges_in_few_iterations(spark, monkeypatch, operator, rows):
    scratch_dirs = []
    materialize = scratch.materialize
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda df, within: scratch_dirs.append(within) or materialize(df, within),
    )
    assert (
        operator(make_df(spark, "a int, b int", make_shuffled_chain(300))).count()
        == rows
    )
    assert len(scratch_dirs) <= 12
    assert [path for path in scratch_dirs if Path(path).exists()] == scratch_dirs[-1:]


def test_reachability_finds_minimum_hops_with_increasing_stride(spark, monkeypatch):
    monkeypatch.setattr(graph, "PASSES_PER_STRIDE", 2)
    edges = [*pairwise(range(30)), (3, 9), (29, 0)]
    starts = [(-1, 0), (-1, 20), (-2, 5), (-3, 99)]
    reachable_df = find_reachable_nodes(
        make_df(spark, "a int, b int", starts), make_df(spark, "a int, b int", edges)
    )
    assert_rows_equal(
        reachable_df,
        [
            (start, node, hops - 1)
            for start, node, hops in reference_distances(edges + starts)
            if start < 0
        ],
    )


def test_subtree_aggregates_around_hub_avoid_full_transitive_closure(spark):
    rng, hub, nodes = random.Random(1), 0, range(610)
    edges = [(rng.choice([hub, rng.randrange(node)]), node) for node in range(1, 400)]
    edges += [(node, hub) for node in range(300, 600)] + [
        (7, 150),
        (150, 90),
        (450, 90),
        (451, 450),
    ]
    edges += [(600, 601), (601, 602), (602, 600), (602, 603), (601, 90), (604, 604)]
    values = [(rng.choice(nodes), rng.randrange(500)) for _ in range(600)]
    descendants = {node: {} for node in nodes}
    for node, member, hops in reference_distances(edges):
        descendants[node][member] = hops

    subtrees = Subtrees.of(
        make_df(spark, "n int", zip(nodes)), make_df(spark, "a int, b int", edges)
    )
    closure = {node: members | {node: 0} for node, members in descendants.items()}
    assert_rows_equal(
        subtrees.shapes(),
        [
            (n, len(closure[n]) - 1, max(closure[n].values()), n in descendants[n])
            for n in nodes
        ],
    )
    counts = {
        node: len({value for member, value in values if member in closure[node]})
        for node in nodes
    }
    assert_rows_equal(
        subtrees.distinct_counts(make_df(spark, "n int, v int", values)),
        [c for c in counts.items() if c[1]],
    )
    assert 30 * (subtrees.patches.count() + subtrees.reached.count()) < sum(
        map(len, closure.values())
    )
