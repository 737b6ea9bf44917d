"""A minimal perfect hash of one shard's digests.

The construction follows Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (SEA 2017).
At each level, keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys move to the
next level. A key's slot is its rank: the number of set bits before its own. This takes about 3.3 bits per key.
"""

from dataclasses import dataclass

import numpy as np

from docketry.llm.hashing import mix64

BITS_PER_UNPLACED_KEY = 2
# Each level places about 60% of the remaining keys, so only duplicate keys reach this limit.
MAX_LEVELS = 100


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for column in keys.T:
        hashes = mix64(mix64(hashes) ^ column)
    return (hashes % np.uint64(num_bits)).view(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps n known keys, each a row of uint64 values, one-to-one onto the slots 0 to n - 1."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            num_bits = max(64, BITS_PER_UNPLACED_KEY * len(keys))
            positions = _bit_positions(keys, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate(levels)).tobytes() if levels else b"",
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get -1 or another key's slot, so the caller must verify the match."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, num_bits in enumerate(self.level_sizes):
            positions = level_offset + _bit_positions(keys[pending], level, num_bits)
            found = bits[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending = pending[~found]
            level_offset = level_offset + num_bits
        return slots
