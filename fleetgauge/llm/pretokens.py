"""Pre-tokenization for byte-level BPE, which merges only within a pre-token.

A pre-token is an English contraction, or a run of letters, numbers, other symbols or whitespace.
The last whitespace character before a word is its own pre-token, except a plain space, which joins the word.
"""

import re
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from fleetgauge.llm.arrays import lengths_to_offsets

# Contraction suffixes, without the apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@cache
def character_kinds() -> np.ndarray:
    """Classify every code point using the tokenizers library's own tables, since new Unicode versions add letters."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    # Process in chunks, as the library uses about 100 bytes per character. Skip surrogates, which are not characters.
    for code_points in np.array_split(
        np.r_[:0xD800, 0xE000 : len(char_classes)].astype("<u4"), 32
    ):
        characters = code_points.tobytes().decode("utf-32-le")
        for char_class, pattern in {
            _LETTER: r"\p{L}",
            _NUMBER: r"\p{N}",
            _SPACE: r"\s",
        }.items():
            char_classes[
                _code_points(
                    normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
                        characters
                    )
                )
            ] = char_class
    return char_classes


def pretokenize(
    texts: Sequence[str], char_classes: np.ndarray, atomic_pattern: re.Pattern | None
) -> tuple[pa.Array, np.ndarray]:
    """Return all UTF-8 pre-tokens and the count per text. Each ``atomic_pattern`` match is a single pre-token."""
    joined = "".join(texts)
    code_points = _code_points(joined)
    text_offsets = lengths_to_offsets(np.array([len(text) for text in texts], np.int64))
    atomic_spans = [
        (offset + match.start(), offset + match.end())
        for offset, text in zip(text_offsets, texts)
        for match in (atomic_pattern.finditer(text) if atomic_pattern else ())
    ]
    # Splitting rules never cross the boundary of a text or an atomic token.
    hard_boundaries = np.zeros(len(code_points) + 1, bool)
    hard_boundaries[np.append(text_offsets, np.array(atomic_spans, np.int64))] = True

    is_start = _run_starts(code_points, char_classes.take(code_points), hard_boundaries)
    _split_contractions(code_points, is_start, hard_boundaries)
    for start, end in atomic_spans:
        is_start[start + 1 : end] = False

    utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
    byte_offsets = np.flatnonzero(np.append(utf8_bytes & 0xC0 != 0x80, True))
    split_offsets = np.flatnonzero(is_start)
    buffers = [
        None,
        pa.py_buffer(byte_offsets[split_offsets].astype(np.int32)),
        pa.py_buffer(utf8_bytes),
    ]
    return pa.Array.from_buffers(pa.binary(), len(split_offsets) - 1, buffers), np.diff(
        np.searchsorted(split_offsets, text_offsets)
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _run_starts(
    code_points: np.ndarray, char_classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    is_start = hard_boundaries.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    before_word = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~hard_boundaries[1:-1]
    )
    is_start[:-2] |= before_word
    is_start[1:-1] &= ~(before_word & (code_points[:-1] == ord(" ")))
    return is_start


def _split_contractions(
    code_points: np.ndarray, is_start: np.ndarray, hard_boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
