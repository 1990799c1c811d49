"""Incremental suffix array index for one corpus shard.

Uses the logarithmic method of Bentley and Saxe (1980). Suffixes are sorted by their first `depth`
bytes only, where `depth` is the match length.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from panelcast.llm.support.arrays import differs_from_previous, sliding_view


class SuffixIndex:
    """Index of all suffixes seen in a shard, stored in levels of 1, 2, 4, ... batches.

    Each batch is checked against O(log n) levels, and each suffix is merged O(log n) times.
    """

    def __init__(self, depth: int):
        self.depth = depth
        self.levels: list[SuffixArray] = []

    def add(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Index a batch and return a mask of `starts` that match an earlier suffix in any batch."""
        while (
            len(self.levels) > 1 and self.levels[-2].batches == self.levels[-1].batches
        ):
            last_level = self.levels.pop()
            self.levels[-1] = self.levels[-1].merge(last_level)

        batch = SuffixArray.build(text, starts, self.depth)
        for level in self.levels:
            _, matched = level.scan(batch)
            batch = replace(
                batch, suffixes=batch.suffixes[~matched], heads=batch.heads[~matched]
            )
        self.levels.append(batch.without_unused_text())

        is_repeated = np.ones(len(text), bool)
        is_repeated[batch.suffixes] = False
        return is_repeated[starts]


@dataclass(frozen=True)
class SuffixArray:
    """Offsets of distinct suffixes of `text` in suffix order, with 8-byte prefixes in `heads`."""

    text: np.ndarray
    suffixes: np.ndarray
    heads: np.ndarray
    depth: int
    batches: int = 1

    @classmethod
    def build(cls, text: np.ndarray, starts: np.ndarray, depth: int) -> SuffixArray:
        """Sort and deduplicate the suffixes at `starts`, keeping the earliest occurrence of each."""
        heads = sliding_view(text, ">u8")[starts].astype(np.uint64)
        order = np.argsort(heads)
        suffixes, heads = starts[order], heads[order]

        is_group_start = differs_from_previous(heads)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        prefixes = sliding_view(text, f"S{depth}")[suffixes[tied]]
        order = np.argsort(prefixes, kind="stable")
        suffixes[tied] = suffixes[tied[order]]
        is_group_start[tied] = differs_from_previous(prefixes[order])

        group_starts = np.flatnonzero(is_group_start)
        return cls(
            text,
            np.minimum.reduceat(suffixes, group_starts),
            heads[group_starts],
            depth,
        )

    def scan(self, other: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the insertion rank of each suffix of `other`, and whether this array contains it.

        The sorted 8-byte prefixes are compared first; the text is only read to break ties.
        """
        low = np.searchsorted(self.heads, other.heads, "left")
        high = np.searchsorted(self.heads, other.heads, "right")
        matched = np.zeros(len(low), bool)
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            mid_prefixes = self._prefixes(mid)
            query_prefixes = other._prefixes(active)
            is_smaller = mid_prefixes < query_prefixes
            matched[active] |= mid_prefixes == query_prefixes
            low[active[is_smaller]] = mid[is_smaller] + 1
            high[active[~is_smaller]] = mid[~is_smaller]
            active = active[low[active] < high[active]]
        return low, matched

    def merge(self, other: SuffixArray) -> SuffixArray:
        ranks, _ = self.scan(other)
        return SuffixArray(
            np.concatenate([self.text, other.text]),
            np.insert(self.suffixes, ranks, other.suffixes + len(self.text)),
            np.insert(self.heads, ranks, other.heads),
            self.depth,
            self.batches + other.batches,
        )

    def without_unused_text(self) -> SuffixArray:
        """Drop bytes not covered by any indexed suffix, so that duplicates use no memory."""
        coverage_deltas = np.zeros(len(self.text) + 1, np.int32)
        coverage_deltas[self.suffixes] += 1
        coverage_deltas[self.suffixes + self.depth] -= 1
        is_used = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
        new_offsets = (
            np.cumsum(is_used, dtype=np.int32)[self.suffixes].astype(np.int64) - 1
        )
        return replace(self, text=self.text[is_used], suffixes=new_offsets)

    def _prefixes(self, ranks: np.ndarray) -> np.ndarray:
        return sliding_view(self.text, f"S{self.depth}")[self.suffixes[ranks]]
