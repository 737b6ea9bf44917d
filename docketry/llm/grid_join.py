"""Task-local step of the epsilon grid order join, run on one or two blocks of sorted vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from docketry.llm.batches import flatten_list_array, run_start_mask
from docketry.llm.components import min_reachable_nodes

# Intervals up to this length are compared with a single matrix multiplication.
LEAF_VECTORS = 256
# Unit vectors are at most 2 apart, so this gap separates different groups at any threshold.
_GROUP_GAP = 3.0


def normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalise finite, non-zero vectors into the rows of a float64 matrix, zero-padding shorter vectors."""
    values, offsets = flatten_list_array(embeddings)
    lengths = np.diff(offsets)
    vectors = np.zeros((len(lengths), lengths.max(initial=1)))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values
    # Scale first to avoid overflow or underflow when squaring the components.
    vectors /= np.abs(vectors).max(axis=1)[:, None]
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _bisect_interval(interval: slice) -> tuple[slice, ...]:
    if interval.stop - interval.start <= LEAF_VECTORS:
        return (interval,)
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)


def find_nearby_leaf_pairs(
    points: np.ndarray, left: slice, right: slice, radius: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two intervals and yield the leaf pairs whose bounding boxes are within ``radius``.

    ``left`` must equal or precede ``right``.
    """
    left_points = points[left]
    right_points = points[right]
    gaps = np.maximum(
        np.maximum(
            left_points.min(axis=0) - right_points.max(axis=0),
            right_points.min(axis=0) - left_points.max(axis=0),
        ),
        0,
    )
    if np.linalg.norm(gaps) > radius:
        return
    if max(len(left_points), len(right_points)) <= LEAF_VECTORS:
        yield left, right
        return
    for left_child in _bisect_interval(left):
        for right_child in _bisect_interval(right):
            if left_child.start <= right_child.start:
                yield from find_nearby_leaf_pairs(
                    points, left_child, right_child, radius
                )


def join_blocks(tile: pa.Table, min_cosine: float, radius: float) -> pa.Table:
    """Run a cosine similarity join within one block or between two blocks.

    Return each matched ``vec_id`` with its neighbour count including duplicates (``reach``) and the representative
    of its connected component within the tile (``root``).
    """
    tile = tile.sort_by("position")
    ids, copy_counts, blocks = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "block")
    )
    vectors = normalize_vectors(tile["embedding"].combine_chunks())
    groups = np.cumsum(run_start_mask(tile["group"].to_numpy()))
    points = flatten_list_array(tile["point"].combine_chunks())[0].reshape(len(ids), -1)
    points = np.column_stack([groups * _GROUP_GAP, points])
    left_block = slice(0, np.searchsorted(blocks, blocks[0], "right"))
    right_block = slice(np.searchsorted(blocks, blocks[-1]), len(ids))

    match_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right in find_nearby_leaf_pairs(points, left_block, right_block, radius):
        is_match = (vectors[left] @ vectors[right].T >= min_cosine) & (
            groups[left, None] == groups[right]
        )
        left_indices, right_indices = np.nonzero(
            np.triu(is_match, 1) if left == right else is_match
        )
        if len(left_indices):
            left_indices = left_indices + left.start
            right_indices = right_indices + right.start
            np.add.at(match_counts, left_indices, copy_counts[right_indices])
            np.add.at(match_counts, right_indices, copy_counts[left_indices])
            roots = min_reachable_nodes(
                len(ids), roots[left_indices], roots[right_indices]
            )[roots]
    return pa.table({"vec_id": ids, "reach": match_counts, "root": ids[roots]}).filter(
        match_counts > 0
    )
