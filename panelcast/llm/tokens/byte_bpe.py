"""Vectorized byte-level BPE that applies the merge list to many words at once.

A conventional encoder repeatedly scans each word for its best pair. Here the distinct words in a
block are stored in one linked list, and an inverted index maps each mergeable pair to its
positions. Every merge is applied once, in rank order, at all its positions; only the neighbors of
those positions are reindexed.
"""

from __future__ import annotations

import base64
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, pre_tokenizers

from panelcast.llm.support import arrays
from panelcast.llm.support.workers import MEGABYTE, map_text_blocks, prepare_workers
from panelcast.llm.tokens.segments import SegmentCache

# Standard byte-level BPE pre-tokenizer pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BLOCK_BYTES = 8 * MEGABYTE

_SAFE_PUNCTUATION = '.,;:!?#*$%&)"'


def with_token_ids(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`, the encoding of each full text without special tokens.

    No shuffle is needed: each task encodes only the segments its worker has not cached. Null or
    empty text produces no ids. All rows and columns are preserved, including duplicates and rows
    with a null id; empty input gives empty output. Among equal pairs, the leftmost merges first.
    """
    spark = documents.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    ids = map_text_blocks(
        spark,
        lambda texts: broadcast_vocab.value.encode(texts),
        "array<int>",
        BLOCK_BYTES,
    )
    return documents.withColumn("token_ids", ids)


def with_decoded_bytes(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`, the bytes decoded from `token_ids`.

    A null list or id decodes to no bytes. An out-of-vocabulary id raises an error.
    """
    prepare_workers(encoded.sparkSession)
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(token_ids)

    return encoded.withColumn("decoded", decode("token_ids"))


def with_round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one UDF, adding a `round_trip` struct of `ids` and `decoded` bytes.

    The ids are little-endian 32-bit integers, matching the training shard format.
    """
    spark = documents.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        packed = arrays.binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())
        return pa.StructArray.from_arrays(
            [packed, broadcast_vocab.value.decode(ids)], ["ids", "decoded"]
        )

    round_trip = map_text_blocks(
        spark, encode_and_decode, "struct<ids binary, decoded binary>", BLOCK_BYTES
    )
    return documents.withColumn("round_trip", round_trip)


class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank, and the merge pair for each multi-byte token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pattern = pattern
        self._no_token = max(ranks.values()) + 1
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(self._no_token)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )

        merge_ranks = np.array(
            [rank for token, rank in ranks.items() if len(token) > 1], np.int32
        )
        self._parts = np.zeros((self._no_token, 2), np.int32)
        for rank in merge_ranks.tolist():
            self._parts[rank] = _last_merge(token_by_rank[rank], ranks)
        keys = self._pair_key(*self._parts[merge_ranks].T)
        self._pair_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._pair_ranks = merge_ranks[np.argsort(keys)]

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return arrays.join_lists(*self._memo(texts))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        data, offsets = arrays.flat_bytes(self._tokens.take(token_ids.flatten()))
        row_offsets = arrays.lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        return arrays.binary_array(data, offsets[row_offsets])

    @cached_property
    def _memo(self) -> SegmentCache:
        marks = _SAFE_PUNCTUATION if self._pattern == SPLIT_PATTERN else None
        return SegmentCache(self._encode_segments, marks)

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        # This regex engine matches the same Unicode letters as standard encoders; Python's differ.
        pre_tokenize = pre_tokenizers.Split(
            Regex(self._pattern), "removed", invert=True
        ).pre_tokenize_str
        texts = segments.to_numpy(zero_copy_only=False)
        matches = ([word for word, _ in pre_tokenize(text)] for text in texts)
        word_lists = pa.array(matches, pa.list_(pa.string()), size=len(segments))
        words = word_lists.flatten().dictionary_encode()
        ids = self._replay(words.dictionary).take(words.indices)
        return arrays.join_lists(ids, word_lists.offsets.to_numpy())

    def _replay(self, words: pa.Array) -> pa.ListArray:
        """Apply the merges and return each word's ids. A token's position is its first byte's."""
        data, offsets = arrays.flat_bytes(words)
        sentinel = len(data)
        tokens = np.append(self._byte_ids[data], np.int32(self._no_token))
        prev_pos = np.arange(-1, sentinel)
        next_pos = np.arange(1, sentinel + 2)
        prev_pos[offsets] = next_pos[offsets - 1] = sentinel

        pair_index = self._index_pairs(np.arange(sentinel), tokens, next_pos)
        for rank in range(self._no_token):
            if rank not in pair_index:
                continue
            positions = pair_index.pop(rank)
            left, right = self._parts[rank]
            positions = positions[
                (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
            ]
            if len(positions) == 0:
                continue
            if left == right:
                positions = _drop_overlapping_pairs(np.unique(positions), next_pos)
            right_positions = next_pos[positions]
            tokens[positions], tokens[right_positions] = rank, self._no_token
            next_pos[positions] = successors = next_pos[right_positions]
            prev_pos[successors] = positions
            # A pair appears only when its newer token is created, so no entry is overwritten.
            pair_index |= self._index_pairs(
                np.concatenate([prev_pos[positions], positions]), tokens, next_pos
            )

        remaining = np.flatnonzero(tokens != self._no_token)
        word_offsets = np.searchsorted(remaining, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(word_offsets, tokens[remaining])

    def _index_pairs(
        self, positions: np.ndarray, tokens: np.ndarray, next_pos: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Group the `positions` that start a mergeable pair by merge rank."""
        keys = self._pair_key(tokens[positions], tokens[next_pos[positions]])
        key_idx = self._pair_keys.searchsorted(keys)
        mergeable = self._pair_keys[key_idx] == keys
        ranks = self._pair_ranks[key_idx[mergeable]]
        if len(ranks) == 0:
            return {}
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[mergeable][order]
        bounds = [
            *arrays.differs_from_previous(ranks).nonzero()[0].tolist(),
            len(ranks),
        ]
        return {
            int(ranks[start]): positions[start:stop] for start, stop in pairwise(bounds)
        }

    def _pair_key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(self._no_token + 1) + right


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Return the ranks of the pair that merges into `token`. The pair is the same in any text."""
    token_rank = ranks[token]
    parts = [token[pos : pos + 1] for pos in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        pos = pair_ranks.index(min(pair_ranks))
        if pair_ranks[pos] >= token_rank:
            raise ValueError(
                f"no sequence of earlier merges leads to the token {token!r}"
            )
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical tokens, starting from the left."""
    indices = np.arange(len(positions))
    overlaps_previous = np.append(False, next_pos[positions[:-1]] == positions[1:])
    run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
    return positions[(indices - run_start) % 2 == 0]
