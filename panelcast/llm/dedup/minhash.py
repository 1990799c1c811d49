"""Shingle sets, b-bit MinHash signatures and join keys for a multi-index Hamming join.

See Li and König (2010) for the signatures, and Norouzi et al. (2012) for the index.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from panelcast.llm.support import arrays

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    A signature has `chunks * chunk_symbols` 16-bit symbols. Two sets with Jaccard similarity J
    differ in a fraction of about 1 - J of them. With the defaults, the probability that a pair
    falls outside the Hamming radius is 2 in 100,000 at exactly 75% similarity, and 1 in 200 million
    at 80%. A lower `min_percent` requires shorter chunks or a higher `chunk_errors`.
    """

    min_percent: int = 75
    shingle_words: int = 5
    chunks: int = 32
    chunk_symbols: int = 5
    chunk_errors: int = 1

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """Maximum Hamming distance that guarantees at least one chunk within `chunk_errors`."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than `shingle_words` words forms a single shingle.
        """
        data, offsets = arrays.flat_bytes(texts)
        words, word_offsets = arrays.split_words(arrays.lower_ascii(data), offsets)
        shingles = word_hashes = arrays.hash_strings(words)
        remaining_words = np.repeat(
            word_offsets[1:], np.diff(word_offsets)
        ) - np.arange(len(words))
        for step in range(1, self.shingle_words):
            extended = shingles * arrays.GOLDEN_GAMMA + np.roll(word_hashes, -step)
            shingles = np.where(remaining_words > step, extended, shingles)
        shingles = arrays.mix64(shingles)

        sets = []
        for start, end in pairwise(word_offsets.tolist()):
            hashes = np.sort(
                shingles[start : min(max(end - self.shingle_words, start) + 1, end)]
            )
            sets.append(hashes[arrays.differs_from_previous(hashes)])
        return sets

    def signature(self, shingles: np.ndarray) -> bytes:
        min_hashes = np.full(self.symbols, np.iinfo(np.uint32).max, np.uint32)
        odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                self._multipliers * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes >> 1).astype("<u2").tobytes()

    def symbol_matrix(self, signatures: pa.Array) -> np.ndarray:
        return arrays.flat_bytes(signatures)[0].view("<u2").reshape(-1, self.symbols)

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """Return one join key per chunk and combination of positions allowed to differ.

        By the pigeonhole principle, two signatures within the radius share at least one key.
        """
        chunks = symbols.reshape(-1, self.chunks, self.chunk_symbols)
        num_exact = self.chunk_symbols - self.chunk_errors
        position_subsets = np.array(
            list(combinations(range(self.chunk_symbols), num_exact))
        )
        keys_per_signature = self.chunks * len(position_subsets)
        keys = np.arange(1, keys_per_signature + 1, dtype=np.uint64).reshape(
            self.chunks, -1
        )
        for positions in position_subsets.T:
            keys = arrays.mix64(keys) + chunks[:, :, positions]
        return keys.reshape(-1, keys_per_signature).view(np.int64)

    def links(self, overlaps: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
        """Return which candidate sets meet the Jaccard threshold against a set of `size` shingles.

        `sizes` holds the candidate set sizes and `overlaps` the intersection sizes.
        """
        return 100 * overlaps >= self.min_percent * (sizes + size - overlaps)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        seeds = np.arange(1, self.symbols + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        return (arrays.mix64(seeds).astype(np.uint32) | np.uint32(1))[:, None]
