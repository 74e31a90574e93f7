r"""Pre-tokenizes text for byte-level BPE. Merges never cross pre-token (piece) boundaries.

This is a vectorized implementation, based on character classes, of the following pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.batches import RaggedArray, concat_ranges

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def split_pieces(
    texts: RaggedArray, special_tokens: Collection[str] = ()
) -> RaggedArray:
    """Split ``texts`` into one row of bytes per pre-token, keeping ``special_tokens`` intact."""
    joined = str(texts.values, "utf-8")
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    byte_offsets = np.append(
        np.flatnonzero(texts.values & 0xC0 != 0x80), len(texts.values)
    )
    text_starts = np.searchsorted(byte_offsets, texts.bounds)
    special_starts, special_ends = _find_occurrences(
        joined, text_starts, special_tokens
    )

    is_hard_boundary = np.zeros(len(code_points) + 1, bool)
    is_hard_boundary[np.concatenate([text_starts, special_starts, special_ends])] = True
    classes = _classify_code_points(code_points)
    is_space = classes == _SPACE

    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    is_boundary[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    is_boundary[
        concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    return RaggedArray(texts.values, byte_offsets[is_boundary])


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    present = np.zeros(code_points.max(initial=0) + 1, bool)
    present[code_points] = True
    characters = pa.array(map(chr, np.flatnonzero(present).tolist()), pa.string())
    masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _SPACE: pc.match_substring_regex(characters, r"[\t-\r\x{85}\pZ]"),
    }
    lookup = np.zeros(len(present), np.uint8)
    lookup[present] = np.select(
        [np.asarray(mask) for mask in masks.values()], list(masks), _OTHER
    )
    return lookup[code_points]


def _find_occurrences(
    joined: str, text_starts: np.ndarray, strings: Collection[str]
) -> np.ndarray:
    """Return the starts and ends of the leftmost-longest matches of ``strings`` in each text."""
    present = sorted(
        (string for string in strings if string in joined), key=len, reverse=True
    )
    pattern = re.compile("|".join(map(re.escape, present)))
    bounds = pairwise(text_starts.tolist()) if present else ()
    spans = [
        match.span()
        for start, end in bounds
        for match in pattern.finditer(joined, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T
