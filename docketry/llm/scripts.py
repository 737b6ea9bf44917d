"""Split texts into words (runs of letters in one Unicode script) and compute hashed character trigram features."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from docketry.llm.batches import lengths_to_offsets
from docketry.llm.hashing import GOLDEN_RATIO_64, mix64

# Inclusive Unicode code point ranges per script. Letters outside these ranges share a fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ids: 0 for non-letters, then the named scripts, then the fallback script.
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
FEATURE_BITS = 18

# Cased letters only occur in the first two Unicode planes.
_CASED_CODE_POINT_LIMIT = 0x20000


@cache
def _code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to script id and to lowercase code point. Non-letters map to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    scripts = np.full(len(code_points), NUM_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    code_points[:_CASED_CODE_POINT_LIMIT] = [
        ord(chr(code).lower()[0]) for code in range(_CASED_CODE_POINT_LIMIT)
    ]
    return scripts * is_letter, code_points * is_letter


@dataclass(frozen=True)
class ScriptWords:
    """Words in a text batch, with word offsets per text (``bounds``) and letter offsets per word (``letter_bounds``)."""

    bounds: np.ndarray
    letter_bounds: np.ndarray
    # Per word: start offset within its text (in code points), script id and hashed whole-word feature.
    starts: np.ndarray
    scripts: np.ndarray
    word_features: np.ndarray
    # Per letter: hashed feature of the trigram centered on it.
    letter_features: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "ScriptWords":
        """Split ``texts``, which must not contain nulls, into words."""
        strings = texts.to_pylist()
        offsets = lengths_to_offsets([len(text) + 1 for text in strings]) + 1
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        scripts, letters = (table[code_points] for table in _code_point_tables())
        run_starts = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        word_runs = np.flatnonzero(scripts[run_starts])
        starts = run_starts[word_runs]
        letter_bounds = lengths_to_offsets(
            run_starts[word_runs + 1] - run_starts[word_runs]
        )
        bounds = np.searchsorted(starts, offsets)

        # Pack three 21-bit code points into one uint64.
        letters = letters.astype(np.uint64)
        trigram_hashes = mix64(
            (letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:])[scripts[1:-1] > 0]
        )
        word_hashes = (
            np.add.reduceat(trigram_hashes, letter_bounds[:-1]) * GOLDEN_RATIO_64
        )
        features = (
            (hashes >> (64 - FEATURE_BITS)).view(np.int64)
            for hashes in (word_hashes, trigram_hashes)
        )
        return cls(
            bounds,
            letter_bounds,
            starts - np.repeat(offsets[:-1], np.diff(bounds)),
            scripts[starts],
            *features
        )
