"""Content-defined anchors that route identical byte strings to the same shard.

A window is the `length` bytes starting at some offset in a text. Its anchor is the minimum hash of
its shorter substrings (a minimizer; Roberts et al., 2004). Identical windows have the same anchor.
Adjacent windows usually share an anchor too, so they are shuffled together as a single run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from panelcast.llm.dedup.tallies import block_tallies
from panelcast.llm.support import arrays

RUN_SCHEMA = "key long, doc_id long, start int, windows int, tally long"

# Windows hashed per chunk, sized to fit in the CPU cache. Also the maximum run length.
_CHUNK_SIZE = 1 << 15


def anchor_runs(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Group all windows in a block's texts into runs, with each run's anchor as `key`.

    A run's weight is its window count, plus one if its anchor recurs within it. A window can
    therefore have a duplicate only if its anchor's total weight differs from its run's `windows`.
    """
    data, offsets = arrays.flat_bytes(block["text"])
    n_windows = max(len(data) - length + 1, 0)
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_run_start = np.zeros(len(data) + 1, bool)
    is_run_start[offsets] = is_run_start[start_limits] = True

    anchors = [np.zeros(0, np.uint64)]
    repeat_offsets = [np.zeros(0, np.int64)]
    for start in range(0, n_windows, _CHUNK_SIZE):
        min_hashes, last_hashes = _window_anchors(
            data[start : start + _CHUNK_SIZE + length - 1], length
        )
        start_mask = is_run_start[start : start + len(min_hashes)]
        start_mask |= arrays.differs_from_previous(min_hashes)
        anchors.append(min_hashes[start_mask])
        repeat_offsets.append(
            start + np.flatnonzero((last_hashes == min_hashes) & ~start_mask)
        )

    run_starts = np.flatnonzero(is_run_start[:n_windows])
    run_lengths = np.diff(run_starts, append=n_windows)
    weights = run_lengths.copy()
    weights[np.searchsorted(run_starts, np.concatenate(repeat_offsets)) - 1] += 1

    doc_index = np.searchsorted(offsets, run_starts, "right") - 1
    in_bounds = run_starts < start_limits[doc_index]
    keys = np.concatenate(anchors)[in_bounds].view(np.int64)
    doc_index = doc_index[in_bounds]
    return pa.record_batch(
        {
            "key": keys,
            "doc_id": block["doc_id"].take(doc_index),
            "start": (run_starts[in_bounds] - offsets[doc_index]).astype(np.int32),
            "windows": run_lengths[in_bounds].astype(np.int32),
            "tally": block_tallies(keys, weights[in_bounds]),
        }
    )


def _window_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum and last n-gram hash, with n up to a third of `length`."""
    hashes = arrays.mix64(arrays.sliding_view(data, "<u8").copy())
    n = 8
    while 2 * n <= length // 3:
        hashes = hashes[:-n] * (arrays.GOLDEN_GAMMA + np.uint64(n)) + hashes[n:]
        n *= 2

    min_hashes = hashes
    covered = 1
    width = length - n + 1
    while covered < width:
        step = min(covered, width - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes, hashes[width - 1 :]
