import math

import numpy as np

from docketry.llm import grid_join
from docketry.llm import similar_vectors as operator
from docketry.llm.queries import embedding_duplicate_classes, read_table
from docketry.llm.similar_vectors import similar_vectors
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import assert_rows_equal, make_df


def table(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>, label int", rows)
    )


def reference_vector_clusters(rows, min_cosine):
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (node, degree, roots[node], roots[node] == node)
        for node, degree in zip(ids, adjacency.sum(axis=1))
    ]


def test_sample_matches_brute_force(spark, large_sample):
    embeddings = read_table(spark, large_sample, "embeddings")
    rows = embeddings.select("vec_id", "embedding", "label").collect()
    assert_rows_equal(
        embedding_duplicate_classes(spark, large_sample),
        reference_vector_clusters(rows, 0.93),
    )
    assert_rows_equal(
        similar_vectors(embeddings, 0.35, block_size=300),
        reference_vector_clusters(rows, 0.35),
    )


def test_pruning_distant_and_tightly_clustered_blocks_preserves_links(
    spark, monkeypatch
):
    original_map_groups = operator.map_groups
    captured_tiles = []
    monkeypatch.setattr(
        operator,
        "map_groups",
        lambda df, *args: captured_tiles.append(df) or original_map_groups(df, *args),
    )
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(1000, 3)) @ rng.normal(
        size=(3, 24)
    ) + 0.02 * rng.normal(size=(1000, 24))
    clustered = scattered[0] + 0.002 * rng.normal(size=(600, 24))
    vectors = rng.permutation(
        np.concatenate(
            [scattered, clustered, clustered[:50], scattered[:50], scattered[[1] * 100]]
        )
    )
    rows = [
        (vec_id, vector, int(vec_id % 7 == 0))
        for vec_id, vector in enumerate(vectors.tolist())
    ]

    assert_rows_equal(
        similar_vectors(table(spark, rows), 0.995, axes=3, block_size=20),
        reference_vector_clusters(rows, 0.995),
    )
    num_blocks = len(rows) / 20
    assert (
        captured_tiles[0].select("one", "other").distinct().count() < num_blocks**2 / 16
    )


def test_prunes_distant_leaf_pairs():
    points = np.arange(8.0 * grid_join.LEAF_VECTORS)[:, None]
    full_range = slice(0, len(points))
    assert (
        len(list(grid_join.find_nearby_leaf_pairs(points, full_range, full_range, 1.0)))
        == 8 + 7
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0, 0.0], 2),
        (15, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (20, [1.0, 0.0], 1),
        (20, [1.0, 0.0], 1),
        (21, [1.0, -0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    rows += [
        (22, [1e300, 1e299], 1),
        (23, [1e-300, 0.0], 1),
        (30, [1.0] * 2000, 1),
        (31, [2.0] * 2000, 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(16)]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in range(20, 24)] + [
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert_rows_equal(similar_vectors(table(spark, rows)), expected)


def test_empty_input(spark):
    assert similar_vectors(table(spark, [])).isEmpty()
