"""Exact top-k inner product search, pruned by vector norm and by partial sums in an SVD basis.

The bounds are those of LEMP (Teflioudi et al., 2015) and FEXIPRO (Li et al., 2017).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    log2,
    pmod,
    raise_error,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.support.documents import deduplicate_by_key
from panelcast.llm.support.workers import prepare_workers
from panelcast.operators.joins import join_shuffled
from panelcast.operators.ordering import top_k
from panelcast.runtime.scratch import stage, workspace

# Approximate vector components per block. A task holds one query block and one candidate block.
BLOCK_COMPONENTS = 1 << 21
MAX_BLOCK_QUERIES = 16_384
# Partial sums use the leading directions that cover this fraction of the candidates' squared norm.
HEAD_ENERGY = 0.9
# Each batch multiplies the total number of candidates searched by this factor.
BATCH_GROWTH_FACTOR = 8

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_CANDIDATE_BATCH_SIZE = 256
# Components are 64-bit, so there are at most about 4,000 to 5,000 norm tiers.
_TIERS_PER_DOUBLING = 64
# An inner product cannot overflow if the product of the two norms is below this value.
_MAX_SAFE_NORM_PRODUCT = 2.0**62
# Relative to the product of the two norms; well above the rounding error of a bound.
_TOLERANCE = 1e-9
_NO_SCORE = np.iinfo(np.int64).min
# Scores are clamped to plus or minus this value, which signals an overflow.
_OVERFLOW = np.iinfo(np.int64).max


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each component x of `embedding` to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate
    ids keep the smallest vector. A quantized component that overflows 64 bits raises an error.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        error = format_string("a component of vector %s overflows 64 bits", "vec_id")
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return when(in_range, floor(scaled)).otherwise(raise_error(error))

    deduplicated = deduplicate_by_key(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    valid = deduplicated.filter(
        forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    )
    vector = transform("embedding", quantize_component)
    return valid.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Return each query's top `k` matches: `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Both inputs come from `quantize_embeddings`; other columns are ignored. A candidate with the
    query's own id is skipped, ties go to the smaller id, and shorter vectors are zero-padded.
    If there are fewer than `k` candidates, all are returned; an empty input produces no rows.
    Vectors need not be normalized. A score that overflows 64 bits raises if it is in the top `k`.

    Candidates are searched in growing batches by descending norm. A query's current k-th match is
    the threshold that a batch must beat. The query is pruned once all remaining norms are too small.
    """
    spark = queries.sparkSession
    prepare_workers(spark)
    with workspace(spark, "search") as materialize:
        query_vectors = materialize(_with_norm(queries), "queries")
        candidate_vectors = materialize(_with_norm(candidates), "candidates")
        width = (
            query_vectors.union(candidate_vectors).agg(F.max(size("vector"))).first()[0]
            or 1
        )

        top_matches = query_vectors.limit(0).selectExpr(
            "0L as query_id", "0 as rank", "vec_id", "0L as score"
        )
        for batch, max_norm in _batch_candidates_by_norm(
            candidate_vectors, _block_rows(width)
        ):
            active_queries = materialize(
                _filter_active_queries(query_vectors, top_matches, k, max_norm),
                "hopeful",
            )
            if active_queries.isEmpty():
                break
            matches = _search_wave(active_queries, batch, width, k).unionByName(
                top_matches.drop("rank")
            )
            top_matches = materialize(
                top_k(matches, ["query_id"], [desc("score"), asc("vec_id")], k), "best"
            )
        return stage(
            top_matches.select("query_id", "rank", "vec_id", _checked_score()),
            "matches",
        )


def _checked_score() -> Column:
    error = format_string(
        "the score of %s and %s overflows 64 bits", "query_id", "vec_id"
    )
    in_range = F.abs("score") < _OVERFLOW
    return when(in_range, col("score")).otherwise(raise_error(error)).alias("score")


def _with_norm(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.select("vec_id", "vector", sqrt(squared_norm).alias("length"))


def _block_rows(width: int) -> int:
    return max(BLOCK_COMPONENTS // width, 1)


def _batch_candidates_by_norm(
    candidates: DataFrame, initial_size: int
) -> Iterator[tuple[DataFrame, float]]:
    """Yield each candidate batch with an upper bound on the norms in it and all later batches.

    A histogram of norm tiers avoids a global sort. Vectors are positioned by hash within a tier,
    so batches keep their target sizes even when many vectors have the same norm.
    """
    tier = floor(_TIERS_PER_DOUBLING * log2(col("length") + 1))
    tiered = candidates.withColumn("tier", tier)
    tiers = tiered.groupBy("tier").agg(
        count("*").alias("size"), F.max("length").alias("longest")
    )
    tiers = tiers.toArrow().sort_by([("tier", "descending")])
    sizes = tiers["size"].to_numpy()
    ends = np.cumsum(sizes)
    bounds = candidates.sparkSession.createDataFrame(
        tiers.append_column("first", [ends - sizes])
    )
    with_bounds = tiered.join(broadcast(bounds), "tier")
    position = col("first") + pmod(xxhash64("tier", "vec_id"), "size")

    start, stop = 0, initial_size
    while start < sizes.sum():
        max_norm = tiers["longest"][ends.searchsorted(start, "right")].as_py()
        yield with_bounds.filter(position.between(start, stop - 1)).select(
            "vec_id", "vector"
        ), max_norm
        start, stop = stop, stop * BATCH_GROWTH_FACTOR


def _filter_active_queries(
    queries: DataFrame, top_matches: DataFrame, k: int, max_norm: float
) -> DataFrame:
    """Join queries to their k-th match, keeping those a norm up to `max_norm` could improve."""
    kth = top_matches.filter(col("rank") == k)
    kth = kth.selectExpr("query_id as vec_id", "vec_id as kth_id", "score as kth_score")
    joined = join_shuffled(queries, kth, ["vec_id"]).fillna({"kth_id": 0})
    joined = joined.withColumn("kth_score", coalesce("kth_score", lit(_NO_SCORE)))
    return joined.filter(
        col("length") * max_norm * (1 + _TOLERANCE) >= col("kth_score")
    ).drop("length")


def _search_wave(
    queries: DataFrame, candidates: DataFrame, width: int, k: int
) -> DataFrame:
    """Search one batch without broadcasting: hash both sides into blocks, one task per block pair."""
    block_rows = _block_rows(width)
    num_query_blocks = math.ceil(queries.count() / min(block_rows, MAX_BLOCK_QUERIES))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = math.ceil(
        max(candidates.count() / block_rows, parallelism / num_query_blocks)
    )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        top_matches = _TopKMatches(query_block, k)
        if len(query_block) and len(candidate_block):
            _search(
                top_matches,
                _to_matrix(query_block, width),
                _ids(candidate_block),
                _to_matrix(candidate_block, width),
            )
        return top_matches.new_matches()

    query_groups = _group_by_tile(
        queries,
        _hash_block_id(num_query_blocks),
        _explode_block_ids(num_candidate_blocks),
    )
    candidate_groups = _group_by_tile(
        candidates,
        _explode_block_ids(num_query_blocks),
        _hash_block_id(num_candidate_blocks),
    )
    return query_groups.cogroup(candidate_groups).applyInArrow(
        search_tile, _MATCH_SCHEMA
    )


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _group_by_tile(vectors: DataFrame, query_block: Column, candidate_block: Column):
    block_columns = query_block.alias("query_block"), candidate_block.alias(
        "candidate_block"
    )
    return vectors.select("*", *block_columns).groupBy("query_block", "candidate_block")


def _ids(block: pa.Table) -> np.ndarray:
    return block["vec_id"].to_numpy()


def _to_matrix(block: pa.Table, width: int) -> np.ndarray:
    vectors = block["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), width), np.int64)
    has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


class _TopKMatches:
    """Top `k` matches per query in a block, best first, initialized with its current k-th match."""

    def __init__(self, queries: pa.Table, k: int):
        self.query_ids = _ids(queries)
        self._kth_scores = queries["kth_score"].to_numpy()[:, None]
        self._kth_ids = queries["kth_id"].to_numpy()[:, None]
        self.scores = np.repeat(self._kth_scores, k, axis=1)
        self._ids = np.repeat(self._kth_ids, k, axis=1)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored candidates into the top k. `rows` holds each candidate's query index."""
        last_scores = self.scores[rows, -1]
        k = self.scores.shape[1]
        is_better = np.where(
            scores == last_scores, ids < self._ids[rows, -1], scores > last_scores
        )
        is_better &= ids != self.query_ids[rows]
        changed = np.unique(rows[is_better])
        rows = np.concatenate([np.repeat(changed, k), rows[is_better]])
        ids = np.concatenate([self._ids[changed].ravel(), ids[is_better]])
        scores = np.concatenate([self.scores[changed].ravel(), scores[is_better]])
        order = np.lexsort((ids, ~scores, rows))
        top_idx = order[rows[order].searchsorted(changed)[:, None] + np.arange(k)]
        self.scores[changed], self._ids[changed] = scores[top_idx], ids[top_idx]

    def new_matches(self) -> pa.Table:
        is_new = (self.scores != self._kth_scores) | (self._ids != self._kth_ids)
        query_ids = np.repeat(self.query_ids, is_new.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[is_new],
                "score": self.scores[is_new],
            }
        )


def _search(
    top_matches: _TopKMatches,
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
) -> None:
    """Update `top_matches` with every candidate that could rank in the top k.

    Candidates are scanned by descending norm. A query is pruned once the product of the norms is
    below its k-th score. Until then, only candidates whose upper bound reaches it are scored.
    """
    query_norms = np.linalg.norm(queries, axis=1)
    candidate_norms = np.linalg.norm(candidates, axis=1)
    directions = _principal_directions(candidates)
    query_proj = _project_with_residual_norm(queries, directions)
    candidate_proj = _project_with_residual_norm(candidates, directions)
    pairs_per_chunk = _block_rows(queries.shape[1])

    norm_order = np.argsort(-candidate_norms)
    for start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
        batch = norm_order[start : start + _CANDIDATE_BATCH_SIZE]
        upper_bounds = query_norms * candidate_norms[batch[0]]
        kth_scores = top_matches.scores[:, -1]
        thresholds = np.where(
            kth_scores == _NO_SCORE, -np.inf, kth_scores - _TOLERANCE * upper_bounds
        )
        active = np.flatnonzero(upper_bounds >= thresholds)
        if len(active) == 0:
            break
        pairs_to_score = np.flatnonzero(
            query_proj[active] @ candidate_proj[batch].T >= thresholds[active, None]
        )
        for offset in range(0, len(pairs_to_score), pairs_per_chunk):
            row, column = np.divmod(
                pairs_to_score[offset : offset + pairs_per_chunk], len(batch)
            )
            query_idx = active[row]
            candidate_idx = batch[column]
            scores = np.einsum(
                "ij,ij->i", queries[query_idx], candidates[candidate_idx]
            )
            may_overflow = (
                query_norms[query_idx] * candidate_norms[candidate_idx]
                >= _MAX_SAFE_NORM_PRODUCT
            )
            for pair in np.flatnonzero(may_overflow):
                scores[pair] = _exact_inner_product(
                    queries[query_idx[pair]], candidates[candidate_idx[pair]]
                )
            top_matches.offer(query_idx, ids[candidate_idx], scores)


def _exact_inner_product(query: np.ndarray, candidate: np.ndarray) -> int:
    """Compute the inner product with arbitrary precision, clamped to plus or minus `_OVERFLOW`."""
    score = sum(map(operator.mul, query.tolist(), candidate.tolist()))
    return max(-_OVERFLOW, min(score, _OVERFLOW))


def _principal_directions(candidates: np.ndarray) -> np.ndarray:
    _, singular_values, directions = np.linalg.svd(candidates, full_matrices=False)
    energy = np.cumsum(singular_values**2)
    return directions[: np.searchsorted(energy, HEAD_ENERGY * energy[-1]) + 1]


def _project_with_residual_norm(
    vectors: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Project vectors onto `directions` and append the norm of the residual.

    By Cauchy-Schwarz, the inner product of two such rows is an upper bound on that of the vectors.
    """
    projected = vectors @ directions.T
    return np.column_stack(
        [projected, np.linalg.norm(vectors - projected @ directions, axis=1)]
    )
