import random

import pytest

from docketry.llm import components
from docketry.llm.components import EDGE_SCHEMA, component_roots
from tests.llm.support import reference_connected_components
from tests.support import assert_rows_equal, make_df


@pytest.mark.parametrize("links_per_task", [0, 400, 10_000])
def test_roots_match_brute_force_for_every_strategy(
    spark, monkeypatch, full_probe, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng, ids = random.Random(5), range(-300, 900)
    edges = [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(300)]
    edges += [(leaf, 250) for leaf in range(300, 800)] + [
        (leaf, 899) for leaf in range(880, 899)
    ]
    edges += [(dst, src) for src, dst in edges[::7]]
    expected = [
        (node, root)
        for node, root in reference_connected_components(ids, edges).items()
        if node != root
    ]
    assert_rows_equal(
        component_roots(
            make_df(spark, EDGE_SCHEMA, [*edges, (850, 850), (851, None), (None, None)])
        ),
        expected,
    )


def test_leaf_nodes_are_pruned_before_iterating(spark, monkeypatch):
    original = components.connected_components
    calls = []
    monkeypatch.setattr(
        components,
        "connected_components",
        lambda edges: calls.append(edges) or original(edges),
    )
    monkeypatch.setattr(components, "LINKS_PER_TASK", 0)
    roots = component_roots(
        make_df(spark, EDGE_SCHEMA, [(1, 2), *((leaf, 2) for leaf in range(3, 1000))])
    )
    assert_rows_equal(roots, [(node, 1) for node in range(2, 1000)])
    assert_rows_equal(calls[0], [(2, 1)])
