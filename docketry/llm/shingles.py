"""Word shingle sets: hashed for sketching, and exact for verifying candidate pairs.

Letters A-Z are lowercased and texts are split into words on ASCII whitespace. A text shorter than the shingle size
produces one shingle containing all its words, and a text without words produces none.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketry.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from docketry.llm.hashing import combine
from docketry.llm.words import Words

# Maximum number of shingle columns per matrix multiplication.
_COLUMNS = 2048


def _shingles(
    values: np.ndarray, offsets: np.ndarray, shingle_words: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the word values at each shingle position (0 past a text's end) and the shingle offsets per text."""
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    padded = np.insert(values, np.repeat(offsets[1:], shingle_words - 1), 0)
    starts = concat_ranges(
        offsets[:-1] + np.arange(len(word_counts)) * (shingle_words - 1), shingle_counts
    )
    return [
        padded[position:][starts] for position in range(shingle_words)
    ], lengths_to_offsets(shingle_counts)


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the offsets per text."""
    words = Words.split(pc.ascii_lower(texts))
    word_hashes, offsets = _shingles(words.hashes(), words.bounds, shingle_words)
    hashes = combine(word_hashes)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = np.flatnonzero(
        run_start_mask(hashes) | run_start_mask(offsets_to_parent_indices(offsets))
    )
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def count_shared_shingles(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return exact pairwise shingle intersection sizes for a small block of texts, with set sizes on the diagonal."""
    words = Words.split(pc.ascii_lower(texts))
    word_codes, offsets = _shingles(words.codes(), words.bounds, shingle_words)
    shingles = np.column_stack(word_codes)
    shingle_keys = pa.Array.from_buffers(
        pa.binary(shingle_words * shingles.itemsize),
        len(shingles),
        [None, pa.py_buffer(shingles)],
    )
    shingle_ids = shingle_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    postings = np.sort(shingle_ids * len(texts) + offsets_to_parent_indices(offsets))
    shingle_ids, text_indices = np.divmod(
        postings[run_start_mask(postings)], len(texts)
    )
    set_sizes = np.bincount(text_indices, minlength=len(texts))

    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    columns = np.cumsum(run_start_mask(shingle_ids[is_shared])) - 1
    text_indices = text_indices[is_shared]
    overlaps = np.zeros((len(texts), len(texts)), np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(columns // _COLUMNS)), len(columns)]
    ):
        incidence = np.zeros(
            (len(texts), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[text_indices[start:end], columns[start:end] - columns[start]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, set_sizes)
    return overlaps
