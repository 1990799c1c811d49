"""Language-agnostic, document-level features for text quality classification."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from panelcast.llm.support import arrays

BYTE_CLASSES = {
    "other": b"",
    "small_letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\r",
    "line_breaks": b"\n",
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
}
WORD_STATISTICS = (
    "mean_word_length",
    "word_length_deviation",
    "one_letter_words",
    "very_long_words",
    "commonest_word",
    "doubled_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_triples",
)
FEATURES = (*BYTE_CLASSES, *WORD_STATISTICS, "words")

_CLASS_OF_BYTE = sum(
    class_id * arrays.byte_set(members)
    for class_id, members in enumerate(BYTE_CLASSES.values())
)
_VERY_LONG_WORD = 25
_HASH_BITS = np.uint64(44)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text.

    All features are fractions except the word length statistics and the `words` count.
    """
    data, offsets = arrays.flat_bytes(texts)
    bin_indices = arrays.parent_indices(offsets) * len(
        BYTE_CLASSES
    ) + _CLASS_OF_BYTE.take(data)
    class_counts = np.bincount(bin_indices, minlength=len(texts) * len(BYTE_CLASSES))
    class_fractions = (
        class_counts.reshape(-1, len(BYTE_CLASSES))
        / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words, word_offsets = arrays.split_words(data, offsets)
    word_counts = np.maximum(np.diff(word_offsets), 1)

    def mean(values: np.ndarray) -> np.ndarray:
        return arrays.list_sums(values, word_offsets) / word_counts

    lengths = np.diff(arrays.flat_bytes(words)[1]).astype(float)
    unigrams = arrays.hash_strings(words)
    bigrams = arrays.mix64(
        _previous_word_hashes(unigrams, word_offsets) * arrays.GOLDEN_GAMMA + unigrams
    )
    trigrams = arrays.mix64(
        _previous_word_hashes(bigrams, word_offsets) * arrays.GOLDEN_GAMMA + unigrams
    )
    repeats = [
        _count_prior_occurrences(keys, word_offsets)
        for keys in (unigrams, bigrams, trigrams)
    ]
    max_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_repeats, arrays.parent_indices(word_offsets), repeats[0])
    return np.column_stack(
        [
            class_fractions,
            mean(lengths),
            np.sqrt(np.maximum(mean(lengths**2) - mean(lengths) ** 2, 0)),
            mean(lengths == 1),
            mean(lengths >= _VERY_LONG_WORD),
            max_word_repeats / word_counts,
            mean(unigrams == _previous_word_hashes(unigrams, word_offsets)),
            *(mean(prior_counts > 0) for prior_counts in repeats),
            np.diff(word_offsets),
        ]
    )


def _previous_word_hashes(hashes: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Lag the hashes by one word within each text, using 0 for the first word."""
    lagged = np.roll(hashes, 1)
    lagged[word_offsets[word_offsets < len(hashes)]] = 0
    return lagged


def _count_prior_occurrences(keys: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Count prior occurrences of each key within its text. Results are ordered by text and key."""
    text_indices = arrays.parent_indices(word_offsets).astype(np.uint64)
    sorted_keys = np.sort(
        text_indices << _HASH_BITS | keys >> (np.uint64(64) - _HASH_BITS)
    )
    positions = np.arange(len(keys))
    return positions - np.maximum.accumulate(
        positions * arrays.differs_from_previous(sorted_keys)
    )
