"""Pre-tokenization: split batches of text into the words that a byte-level tokenizer encodes separately."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

# The split pattern of the public 50k byte-level vocabularies, and the contraction suffixes it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)", regex.DOTALL)
_BORDER, _SPACE = 0, 1
# Splitting uses about 25 bytes per character, so batches are processed in chunks of roughly this size.
_BATCH_CHARS = 1 << 19


def split_words(
    texts: Sequence[str], pattern: str
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all matches of ``pattern`` as UTF-8 bytes, and the offsets where each text's matches start."""
    if pattern != SPLIT_PATTERN:
        matches = list(map(regex.compile(pattern).findall, texts))
        words = pa.array(
            [word for text_matches in matches for word in text_matches], pa.binary()
        )
        return words, np.cumsum([0, *map(len, matches)])
    chunk_ids = np.cumsum(list(map(len, texts))) // _BATCH_CHARS
    chunk_bounds = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    words, counts = zip(
        *(
            _split_by_char_class(texts[start:end])
            for start, end in pairwise(chunk_bounds)
        )
    )
    return pa.concat_arrays(words), np.cumsum(np.concatenate([[0], *counts]))


def _split_by_char_class(texts: Sequence[str]) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the words and the word count of each text.

    Implements ``SPLIT_PATTERN`` as vectorised rules on adjacent characters, which is several times faster.
    """
    joined = "\0".join(["", *texts, "\0"])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    boundaries = np.cumsum([0, *(len(text) + 1 for text in texts)])
    classes = _classify_code_points(code_points)
    classes[boundaries] = classes[-1] = _BORDER

    is_start = np.ones(len(code_points), bool)
    is_start[1:] = classes[1:] != classes[:-1]
    is_start[boundaries] = True
    # Split off the last whitespace character before a word, and attach it to the word if it is a space.
    is_leading_space = (classes[:-1] == _SPACE) & (classes[1:] > _SPACE)
    is_start[:-1] |= is_leading_space
    is_start[1:] &= ~(is_leading_space & (code_points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(char)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    data = joined.encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    offsets = np.append(byte_offsets[is_start], len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    is_word = classes[is_start] != _BORDER
    return segments.filter(is_word), np.diff(np.flatnonzero(~is_word)) - 1


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup = np.zeros(code_points.max() + 1, np.uint8)
    lookup[code_points[code_points > 127]] = lookup[:128] = 1
    for code_point in np.flatnonzero(lookup):
        lookup[code_point] = _CHAR_CLASS_PATTERN.match(chr(code_point)).lastindex
    return lookup[code_points]
