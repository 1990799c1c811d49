"""Best-two-fit bin packing (Friesen and Langston, 1991) on a histogram of lengths.

Items of equal length are interchangeable, so each bin pattern is computed once and reused while
enough items remain. Time and memory depend on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each bin pattern (item counts by length) with the number of bins that use it."""
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    item_counts = np.zeros(capacity + 1, np.int64)
    item_counts[list(histogram)] = list(histogram.values())

    while item_counts.any():
        greedy_pattern = _fill_greedily(item_counts, capacity)
        pattern = _swap_smallest_for_two(greedy_pattern, item_counts, capacity)
        # The swapped-out item must still be available for the greedy fill of the last bin.
        required = greedy_pattern | pattern
        num_bins = 1 + min(
            (item_counts[length] - required[length]) // n
            for length, n in pattern.items()
        )
        for length, count in pattern.items():
            item_counts[length] -= num_bins * count
        yield pattern, int(num_bins)


def _fill_greedily(item_counts: np.ndarray, capacity: int) -> Counter:
    """Fill one bin by repeatedly adding the longest item that fits."""
    pattern = Counter()
    free_space = capacity
    max_length = capacity
    while len(
        candidates := np.flatnonzero(item_counts[: min(free_space, max_length) + 1])
    ):
        length = int(candidates[-1])
        pattern[length] = min(int(item_counts[length]), free_space // length)
        free_space = free_space - length * pattern[length]
        max_length = length - 1
    return pattern


def _swap_smallest_for_two(
    pattern: Counter, item_counts: np.ndarray, capacity: int
) -> Counter:
    """Replace the smallest item with the best-fitting unpacked pair, if that wastes less space.

    Ties go to the most balanced pair, which saves short items for gaps in later bins.
    """
    smallest = min(pattern)
    free_space = (
        capacity - sum(length * count for length, count in pattern.items()) + smallest
    )
    unpacked = item_counts.copy()
    unpacked[list(pattern)] -= list(pattern.values())

    lengths = np.flatnonzero(unpacked[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    totals = np.where((longer > shorter) | (unpacked[shorter] > 1), shorter + longer, 0)
    if totals.max(initial=0) <= smallest:
        return pattern
    best_idx = totals.argmax()
    return (
        pattern
        - Counter([smallest])
        + Counter([int(longer[best_idx]), int(shorter[best_idx])])
    )
