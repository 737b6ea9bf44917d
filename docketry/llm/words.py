"""Vectorized tokenization and word hashing for a batch of texts, without allocating a string per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from docketry.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    flatten_binary_array,
)
from docketry.llm.hashing import GOLDEN_RATIO_64, mix64

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word i is ``data[starts[i]:ends[i]]``, and text j has the words from ``bounds[j]`` to ``bounds[j + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts into words on the bytes in ``separators``, which must include the space character."""
        data, offsets = flatten_binary_array(texts)
        # A leading space separates each text from the previous one. Padding allows 8-byte reads of any word.
        padded = np.insert(data, offsets[:-1], ord(" ")).tobytes() + b" " * 8
        in_word = np.frombuffer(
            padded.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            padded,
            starts,
            ends,
            np.searchsorted(starts, offsets + np.arange(len(offsets))),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    def _read(self, offsets: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] & BYTE_MASKS[np.minimum(byte_counts, 8)]

    def heads(self) -> np.ndarray:
        """Return up to eight leading bytes of each word, packed into a uint64."""
        return self._read(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.lengths
        hashes = mix64(self.heads() + lengths.view(np.uint64) * GOLDEN_RATIO_64)
        long_word_indices = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_word_indices] - 1) // 8
        chunk_offsets = concat_ranges(1, chunk_counts) * 8
        word_indices = np.repeat(long_word_indices, chunk_counts)
        tail_chunks = self._read(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        tail_chunks = mix64(mix64(tail_chunks) + chunk_offsets.view(np.uint64))
        hashes[long_word_indices] += np.add.reduceat(
            tail_chunks, lengths_to_offsets(chunk_counts)[:-1]
        )
        return hashes

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words, giving each distinct word in this batch a unique 1-based code."""
        words_and_gaps = binary_array(
            self.data, np.append(0, np.column_stack([self.starts, self.ends]))
        )
        return (
            words_and_gaps.take(np.arange(1, len(words_and_gaps), 2))
            .dictionary_encode()
            .indices.to_numpy()
            + 1
        )
