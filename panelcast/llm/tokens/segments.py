"""Split texts at boundaries no token can span, so each distinct segment is encoded only once."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.support.arrays import WHITE_SPACE, binary_array, byte_set, flat_bytes
from panelcast.llm.support.workers import MEGABYTE, release_memory

MEMO_BYTES = 64 * MEGABYTE

_LETTERS = byte_set(string.ascii_letters.encode())
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = byte_set(b"\x80\x81\x9a\xc2")


def split_segments(texts: pa.Array, marks: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe boundaries. Return the segments and each text's offset into them.

    Boundaries fall at the start of a whitespace run, and between an ASCII letter and one of the
    punctuation `marks`. A pre-tokenizer that separates letters, symbols and trailing whitespace
    starts a new word at each boundary, regardless of the preceding text.
    """
    data, offsets = flat_bytes(texts)
    positions = (
        np.flatnonzero((WHITE_SPACE | byte_set(marks.encode())).take(data[2:])) + 2
    )
    prev_bytes = data[positions - 1]
    follows_space = WHITE_SPACE[prev_bytes] | _WIDE_SPACE_BYTES[data[positions - 2]]
    is_safe = np.where(
        WHITE_SPACE[data[positions]], ~follows_space, _LETTERS[prev_bytes]
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions[is_safe]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class SegmentCache:
    """Cache of per-segment results that calls `compute` only on cache misses.

    If `marks` is None, no boundary is known to be safe and each text is a single segment. When the
    cache exceeds `MEMO_BYTES`, all but the latest block's segments are evicted.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], marks: str | None):
        self._compute = compute
        self._marks = marks
        self._segments = pa.array([], pa.string())
        self._answers = compute(self._segments)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the per-segment results in order, and each text's offset into them."""
        release_memory()
        if self._marks is None:
            segments = texts.cast(pa.string())
            offsets = np.arange(len(texts) + 1)
        else:
            segments, offsets = split_segments(texts, self._marks)
        dict_encoded = segments.dictionary_encode()
        return self._answer(dict_encoded.dictionary).take(dict_encoded.indices), offsets

    def _answer(self, unique_segments: pa.Array) -> pa.Array:
        input_idx = (
            pc.index_in(self._segments, unique_segments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(unique_segments), -1)
        cache_idx[input_idx[hits]] = hits

        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._segments) + np.arange(len(misses))
        new_segments = unique_segments.take(misses)
        self._answers = pa.concat_arrays([self._answers, self._compute(new_segments)])
        self._segments = pa.concat_arrays([self._segments, new_segments])

        results = self._answers.take(cache_idx)
        if self._segments.nbytes + self._answers.nbytes > MEMO_BYTES:
            self._segments, self._answers = unique_segments, results
        return results
