"""Near-duplicate verification within tiles: groups of candidates small enough for one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.dedup.minhash import SimilarityConfig
from panelcast.llm.support import arrays


def spanning_links(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the edges (`node`, `parent`) of a spanning forest of each tile's similarity graph.

    Members have a `tile`, `doc_id`, `signature` and `shingles`. A non-null `label` identifies a
    document the member is already connected to. There are always fewer edges than members, however
    many pairs match, and a tile's first label is the parent of every node connected to it.
    """

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = [
            _find_tile_edges(tile, similarity) for tile in _rebatch_by_tile(batches)
        ]
        if edges:
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), ["node", "parent"]
            )

    projected = members.select("tile", "doc_id", "label", "signature", "shingles")
    sort_keys = ["tile", members["label"].asc_nulls_last(), "doc_id"]
    tiles = projected.repartition("tile").sortWithinPartitions(sort_keys)
    return tiles.mapInArrow(find_edges, "node long, parent long")


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_tile_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            tile_ids = batch["tile"].to_numpy()
            bounds = [
                *np.flatnonzero(arrays.differs_from_previous(tile_ids)),
                len(batch),
            ]
            yield from (
                (tile_ids[start], batch[start:stop]) for start, stop in pairwise(bounds)
            )

    for _, group in groupby(iter_tile_slices(), itemgetter(0)):
        yield pa.concat_batches([tile_slice for _, tile_slice in group])


def _find_tile_edges(tile: pa.RecordBatch, similarity: SimilarityConfig) -> np.ndarray:
    """Find spanning edges by comparing each member with earlier members of other components."""
    node_ids = tile["label"].fill_null(tile["doc_id"]).to_numpy()
    _, first_indices, inverse = np.unique(
        node_ids, return_index=True, return_inverse=True
    )
    root = first_indices[inverse]
    symbols = similarity.symbol_matrix(tile["signature"])
    sets = _ShingleSets(tile["shingles"])

    for member in range(1, len(node_ids)):
        others = np.flatnonzero(root[:member] != root[member])
        distances = np.count_nonzero(symbols[others] != symbols[member], axis=1)
        neighbours = others[
            np.argsort(distances)[: np.count_nonzero(distances <= similarity.radius)]
        ]
        # Try the nearest neighbour first: it usually matches, so we skip the rest of its component.
        for candidates in (neighbours[:1], neighbours[1:]):
            candidates = candidates[root[candidates] != root[member]]
            if len(candidates):
                overlaps = sets.shared(member, candidates)
                is_match = similarity.links(
                    overlaps, sets.sizes[candidates], sets.sizes[member]
                )
                roots_to_merge = np.append(root[candidates[is_match]], root[member])
                root[np.isin(root, roots_to_merge)] = roots_to_merge.min()

    children = first_indices[root[first_indices] != first_indices]
    return np.stack([node_ids[children], node_ids[root[children]]])


class _ShingleSets:
    """A tile's shingle sets, dictionary-encoded as dense integer codes."""

    def __init__(self, shingles: pa.Array):
        data, offsets = arrays.flat_bytes(shingles)
        encoded = pa.array(data.view(np.uint64)).dictionary_encode()
        self.sizes = np.diff(offsets) // 8
        self._codes = np.split(encoded.indices.to_numpy(), offsets[1:-1] // 8)
        self._marked = np.zeros(len(encoded.dictionary), bool)

    def shared(self, member: int, others: np.ndarray) -> np.ndarray:
        self._marked[self._codes[member]] = True
        hits = self._marked.take(
            np.concatenate([self._codes[other] for other in others.tolist()])
        )
        self._marked[self._codes[member]] = False
        return arrays.list_sums(hits, arrays.lengths_to_offsets(self.sizes[others]))
