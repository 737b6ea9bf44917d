"""Encode text with a ``tokenizers`` JSON file, caching the token ids of each distinct word.

Most tokenizers never merge across the start of a word. When that is known to hold, texts are split at word
boundaries, the library encodes only the pieces missing from the worker's cache, and Arrow copies the cached ids for
the rest. This gives the same ids as encoding whole texts, at a fraction of the cost. All other tokenizers fall back
to encoding whole texts.
"""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from docketry.llm.batches import binary_array, flatten_list_array, flatten_binary_array

END_ID = 2
# Bytes of text per encode call, enough to amortize a scan of the word cache.
ENCODE_BYTES = 4 << 20
REMEMBERED_BYTES = 48 << 20
_PIECES_PER_CALL = 4096

# Word splitting is safe for two kinds of tokenizer: byte-level ones with the default regex and no normalizer, and
# ones that keep only matches of the _WORD_SPLIT pattern and use only normalizers from _WORD_NORMALISERS.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_WORD_START = np.array(
    [byte > ord(" ") and byte not in _MULTIBYTE_SPACE_LEAD_BYTES for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def read_tokenizer_json(tokenizer_file: str | os.PathLike) -> str:
    """Read a tokenizer's JSON definition. It is serialized with the tasks, so executors need no access to the file."""
    return Path(tokenizer_file).read_text(encoding="utf-8")


def _stage_steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _supports_word_splitting(definition: str) -> bool:
    config = json.loads(definition)
    for token in config["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" .,")
        ):
            return False
    pre_tokenizers = _stage_steps(config["pre_tokenizer"], "pretokenizers")
    normalizers = _stage_steps(config["normalizer"], "normalizers")
    if not pre_tokenizers or config["model"].get("dropout"):
        return False
    if pre_tokenizers[0] == _WORD_SPLIT:
        return all(step in _WORD_NORMALISERS for step in normalizers)
    return not normalizers and _BYTE_LEVEL.items() <= pre_tokenizers[0].items()


def _word_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, spaces directly before a word, and periods or commas after a letter."""
    is_split = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_split[spaces] = _IS_WORD_START[data[spaces + 1]]
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_split[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    is_split[offsets] = True
    return np.flatnonzero(is_split)


class Encoder:
    """Encodes whole texts without adding special tokens, and without truncation or padding."""

    def __init__(self, definition: str):
        self._by_word = _supports_word_splitting(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def _tokenize(self, pieces: pa.Array) -> list[pa.Array]:
        chunks = []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            texts = pieces.slice(start, _PIECES_PER_CALL).cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._known_ids.type)
            )
        return chunks

    def _recall(self, distinct: pa.Array) -> pa.Array:
        """Look up the token ids of distinct pieces, tokenizing and caching any misses.

        A full cache evicts its newer half, since the frequent words are in the older half.
        """
        match_indices = pc.index_in(self._known, value_set=distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        cached_pieces = pa.concat_arrays([self._known, misses])
        cached_ids = pa.concat_arrays([self._known_ids, *self._tokenize(misses)])
        ids = cached_ids.take(cache_indices)
        while (
            len(cached_pieces)
            and cached_pieces.nbytes + cached_ids.nbytes > REMEMBERED_BYTES
        ):
            cached_pieces, cached_ids = (
                cached_pieces[: len(cached_pieces) // 2],
                cached_ids[: len(cached_pieces) // 2],
            )
        self._known, self._known_ids = cached_pieces, cached_ids
        return ids

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated int32 token ids, with ``end_id`` after each text, and the per-text offsets."""
        data, byte_offsets = flatten_binary_array(texts)
        if self._by_word:
            split_offsets = _word_split_offsets(data, byte_offsets)
            pieces = binary_array(data, split_offsets).dictionary_encode()
            ids, token_offsets = flatten_list_array(
                self._recall(pieces.dictionary).take(pieces.indices)
            )
            token_offsets = token_offsets[np.searchsorted(split_offsets, byte_offsets)]
        else:
            ids, token_offsets = flatten_list_array(
                pa.concat_arrays(self._tokenize(texts))
            )
        return np.insert(ids, token_offsets[1:], end_id), token_offsets + np.arange(
            len(token_offsets)
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's cached encoder. Parallelism is off by default because a worker has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
