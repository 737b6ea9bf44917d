"""Vectorised hash functions for arrays of 64-bit integers."""

from collections.abc import Iterable

import numpy as np

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def combine(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine arrays of hashes element-wise. The result depends on the order of the arrays."""
    combined = np.uint64(0)
    for hashes in hash_arrays:
        combined = combined * GOLDEN_RATIO_64 + hashes
    return mix64(combined)
