"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, each with its own tree over the preceding
bytes. Every node averages its Krichevsky-Trofimov (KT) estimate with the product of its children's
probabilities. Given the training counts, the next bit's probability is then a mixture of the
estimates at all depths of its context.

Counts are keyed by n-gram: a byte and the `depth` preceding bytes packed into one integer, with the
most recent byte in the highest position. N-grams are sharded by their three most recent context
bytes, so each task holds complete subtrees. The next level up (the branches) is aggregated in a
shuffle and joined back. Only the top level above that is collected to the driver; it has at most
256 * 255 nodes regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from panelcast.llm.support import arrays
from panelcast.operators.joins import join_shuffled
from panelcast.runtime.scratch import Stage

SHARD_GRAMS = 50_000
SHARDS_PER_CORE = 4

# Pads the initial context and marks the end of a text. This byte never occurs in valid UTF-8.
_BOUNDARY_BYTE = b"\xff"
_SUBTREE_DEPTH = 3
_LEVEL_SCHEMA = "nodes long, zeros double, ones double, log_children double"


def extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram for each byte and end marker of the binary texts, plus per-text offsets."""
    padded = pc.binary_join_element_wise(_BOUNDARY_BYTE * 7, texts, _BOUNDARY_BYTE, b"")
    data, offsets = arrays.flat_bytes(padded)
    valid_mask = np.ones(len(data), bool)
    valid_mask[offsets[1:, None] - np.arange(1, 8)] = False
    ngrams = arrays.sliding_view(data, "<u8") >> np.uint64(8 * (7 - depth))
    return ngrams[valid_mask[:-7]].view(np.int64), offsets - 7 * np.arange(len(offsets))


def with_log_probabilities(ngrams_df: DataFrame, depth: int, keep: Stage) -> DataFrame:
    """Add a `log10` probability to distinct n-grams (`key`). Their training `count` may be 0."""
    if not 2 <= depth <= 6:
        raise ValueError("the depth must be 2 to 6 bytes")
    sc = ngrams_df.sparkSession.sparkContext
    num_shards = max(
        ngrams_df.count() // SHARD_GRAMS, SHARDS_PER_CORE * sc.defaultParallelism
    )
    shard_key = shiftright(col("key") % 256**depth, 8 * (depth - _subtree_depth(depth)))
    ngrams_by_shard = ngrams_df.withColumn(
        "shard", pmod(xxhash64(shard_key), lit(num_shards))
    ).groupBy("shard")

    def compute_branch_partials(shard: pa.Table) -> pa.Table:
        levels = (_Decision(shard, depth, bit).level for bit in range(8))
        partials = pa.Table.from_batches([level.as_batch() for level in levels])
        return partials.append_column(
            "shard", pa.repeat(shard["shard"][0], len(partials))
        )

    def compute_top_level_partials(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_Level.of(batch).weigh().above.as_batch() for batch in batches)

    partials_df = keep(
        ngrams_by_shard.applyInArrow(
            compute_branch_partials, f"{_LEVEL_SCHEMA}, shard long"
        ),
        "shares",
    )
    branches_df = keep(_sum_by_node(partials_df), "branches")
    top_level_df = _sum_by_node(
        branches_df.mapInArrow(compute_top_level_partials, _LEVEL_SCHEMA)
    )
    top_level_broadcast = sc.broadcast(_Level.of(top_level_df.toArrow()))

    def score_shard(shard: pa.Table, shard_branches: pa.Table) -> pa.Table:
        upper_levels = _Level.of(shard_branches), top_level_broadcast.value
        log10 = sum(
            np.log10(_Decision(shard, depth, bit).finish(*upper_levels))
            for bit in range(8)
        )
        return pa.table({"key": shard["key"], "count": shard["count"], "log10": log10})

    # A branch has at most 256 children, so the join replicates it to at most 256 shards.
    branches_by_shard = join_shuffled(
        partials_df.select("shard", "nodes"), branches_df, ["nodes"]
    ).groupBy("shard")
    return ngrams_by_shard.cogroup(branches_by_shard).applyInArrow(
        score_shard, "key long, count long, log10 double"
    )


def _subtree_depth(depth: int) -> int:
    return min(depth, _SUBTREE_DEPTH)


def _sum_by_node(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy("nodes").agg(
        *(F.sum(name).alias(name) for name in _Level._fields[1:])
    )


class _Level(NamedTuple):
    """Sorted nodes at one tree depth. A node id packs the decision id followed by the context."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> _Level:
        rows = rows.sort_by("nodes")
        return cls(*(rows[name].to_numpy() for name in cls._fields))

    def as_batch(self) -> pa.RecordBatch:
        return pa.record_batch(self._asdict())

    def only(self, nodes: np.ndarray) -> _Level:
        indices = self.nodes.searchsorted(nodes)
        return _Level(*(column[indices] for column in self))

    def weigh(self) -> _NodeWeights:
        log_kt = _log_block_probability(self.zeros, self.ones)
        log_sum = np.logaddexp(log_kt, self.log_children)
        is_first_child = arrays.differs_from_previous(self.nodes >> 8)
        parent_indices = np.cumsum(is_first_child) - 1
        stats = self.zeros, self.ones, log_sum - math.log(2)
        parent_level = _Level(
            self.nodes[is_first_child] >> 8,
            *(np.bincount(parent_indices, stat) for stat in stats),
        )
        return _NodeWeights(np.exp(log_kt - log_sum), parent_indices, parent_level)


class _NodeWeights(NamedTuple):
    """The posterior weight of each node's KT estimate, and its parent's index in `above`."""

    own_weight: np.ndarray
    parent: np.ndarray
    above: _Level


class _Decision:
    """Computes the probability of one bit of each n-gram in a shard, mixing estimates bottom-up."""

    def __init__(self, shard: pa.Table, depth: int, bit: int):
        ngrams = shard["key"].to_numpy()
        counts = shard["count"].to_numpy()
        byte, context = np.divmod(ngrams, 256**depth)
        self._bits = byte >> (7 - bit) & 1
        prefix_bits = (byte | 256) >> (8 - bit)
        leaves, self._node = np.unique(
            prefix_bits * 256**depth + context, return_inverse=True
        )
        ones = np.bincount(self._node, counts * self._bits)
        zeros = np.bincount(self._node, counts) - ones

        # A leaf has only its KT estimate, so use that in place of the product over children.
        self.level = _Level(leaves, zeros, ones, _log_block_probability(zeros, ones))
        self._depth = depth
        self._probability = self._estimate()
        while self._depth >= _subtree_depth(depth):
            self._climb()

    def finish(self, branches: _Level, top_level: _Level) -> np.ndarray:
        """Return the root probabilities, given the next two levels aggregated across all shards."""
        for totals in (branches.only(self.level.nodes), top_level):
            self._node = totals.nodes.searchsorted(self.level.nodes)[self._node]
            self.level = totals
            self._climb()
        while self._depth >= 0:
            self._climb()
        return self._probability

    def _estimate(self) -> np.ndarray:
        zeros = self.level.zeros[self._node]
        ones = self.level.ones[self._node]
        return (np.where(self._bits, ones, zeros) + 0.5) / (zeros + ones + 1)

    def _climb(self) -> None:
        """Mix in this level's estimates by posterior weight, then move to the parent level."""
        weights, parent_indices, parent_level = self.level.weigh()
        own_weight = weights[self._node]
        self._probability = (
            own_weight * self._estimate() + (1 - own_weight) * self._probability
        )
        self.level, self._node, self._depth = (
            parent_level,
            parent_indices[self._node],
            self._depth - 1,
        )


def _log_block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the KT log probability of a bit sequence with the given counts of zeros and ones."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    return np.array([math.lgamma(value) for value in encoded.dictionary.to_numpy()])[
        encoded.indices
    ]
