"""Set similarity sketches and locality-sensitive hashing (LSH) banding.

Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017). A sketch of t coordinates over n
elements takes O(t log t + n) hashes, compared with O(t * n) for MinHash. Two sketches match in a coordinate with
probability equal to the Jaccard similarity, and the number of matches satisfies Chernoff bounds.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from docketry.llm.batches import offsets_to_parent_indices
from docketry.llm.hashing import GOLDEN_RATIO_64, combine, mix64

EMPTY_BIN = np.iinfo(np.uint64).max
# The high bits of a value hold its round number, so earlier rounds always take precedence within a bin.
_ROUND_BITS = 12


def sketch_sets(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Return one sketch of ``size`` coordinates per set. Only sketches of empty sets contain ``EMPTY_BIN``.

    Each round hashes all elements of a set into bins, keeping the minimum value per bin, until no bin is empty.
    After ``size`` rounds, each further round targets one fixed bin, so ``2 * size`` rounds always fill every bin.
    """
    sketches = np.full((len(offsets) - 1, size), EMPTY_BIN)
    set_indices = offsets_to_parent_indices(offsets)
    next_round = 0
    while len(hashes):
        # Extra rounds do not change the result, so batch several rounds for the few small sets that remain.
        rounds = np.arange(
            next_round, min(next_round + 1 + next_round // 2, 2 * size), dtype=np.uint64
        )[:, None]
        round_hashes = mix64(hashes + rounds * GOLDEN_RATIO_64)
        bins = np.where(
            rounds < size, (round_hashes & 0xFFFFFFFF) * size >> 32, rounds - size
        ).view(np.int64)
        values = rounds << (64 - _ROUND_BITS) | round_hashes >> _ROUND_BITS
        np.minimum.at(
            sketches.ravel(), (set_indices * size + bins).ravel(), values.ravel()
        )
        has_empty_bin = (sketches.max(axis=1) == EMPTY_BIN)[set_indices]
        hashes = hashes[has_empty_bin]
        set_indices = set_indices[has_empty_bin]
        next_round = next_round + len(rounds)
    return sketches


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` of ``rows`` coordinates each, and the allowed false negative rate at the threshold."""

    bands: int = 48
    rows: int = 4
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not 0 < self.bands * self.rows < 1 << _ROUND_BITS - 1:
            raise ValueError(
                f"a sketch needs from 1 to {(1 << _ROUND_BITS - 1) - 1} coordinates"
            )

    def buckets(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band for each set. Buckets are not shared between bands."""
        sketches = sketch_sets(hashes, offsets, self.bands * self.rows).reshape(
            -1, self.rows, self.bands
        )
        return combine(
            [np.arange(self.bands, dtype=np.uint64), *sketches.swapaxes(0, 1)]
        ).view(np.int64)

    def sure_agreements(self, similarity: float) -> int:
        """Return a lower bound on the matching bands at ``similarity``, with confidence ``1 - miss_chance``."""
        p_match = similarity**self.rows
        pmf = (
            math.comb(self.bands, k) * p_match**k * (1 - p_match) ** (self.bands - k)
            for k in range(self.bands)
        )
        min_matches = sum(cdf <= self.miss_chance for cdf in accumulate(pmf))
        if not min_matches:
            raise ValueError(
                f"a similarity of {similarity} needs more bands or fewer rows than {self}"
            )
        return min_matches
