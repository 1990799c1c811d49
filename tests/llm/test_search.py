from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from panelcast.llm import queries, search
from tests.llm import corpus
from tests.support import assert_same_rows, expected_rows


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scored = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, n + 1, vec_id, -neg_score)
            for n, (neg_score, vec_id) in enumerate(scored[:k])
        ]
    return sorted(rows)


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("block_components", [1 << 19, 4000])
def test_pruning_matches_brute_force_with_skewed_norms_and_ties(
    spark, monkeypatch, block_components
):
    monkeypatch.setattr(search, "BLOCK_COMPONENTS", block_components)
    monkeypatch.setattr(search, "MAX_BLOCK_QUERIES", 16)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1500, 12)) * 0.6 ** np.arange(12)
    matrix *= rng.lognormal(size=(1500, 1))
    matrix[::3] = 4 * matrix[1]
    matrix[50] = 0
    vectors = search.quantize_embeddings(
        embeddings(spark, list(enumerate(matrix.tolist()))), 1024
    )
    actual = search.top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors)
    quantized = dict(enumerate(np.floor(1024 * matrix).astype(int).tolist()))
    assert sorted(map(tuple, actual.collect())) == brute_force_top_k(
        quantized, range(0, 1500, 50), 10
    )


def test_early_termination_skips_low_norm_vectors(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_COMPONENTS", 40)
    candidate_counts = []
    original_search = search._search_wave

    def search_spy(query_df, candidate_df, *args):
        candidate_counts.append(candidate_df.count())
        return original_search(query_df, candidate_df, *args)

    monkeypatch.setattr(search, "_search_wave", search_spy)
    quantized = {
        n: [1000 + n, n] if n < 20 else [1 + n % 7, n % 3] for n in range(2000)
    }
    vectors = spark.createDataFrame(
        list(quantized.items()), "vec_id long, vector array<long>"
    )
    actual = search.top_inner_products(
        vectors.filter("vec_id % 500 = 0"), vectors
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        quantized, range(0, 2000, 500), 10
    )
    assert candidate_counts == [20]


def test_ties_across_candidate_batches_are_broken_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_COMPONENTS", 10)
    quantized = {n: [3, -4] for n in range(-50, 150)}
    vectors = spark.createDataFrame(
        list(quantized.items()), "vec_id long, vector array<long>"
    )
    actual = search.top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        quantized, range(-50, 150, 50), 10
    )


def test_search_drops_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [(0, [1.0, -0.25]), (-1, [0.5]), (2, []), (3, [-1.0, 2.0, 3.0])]
    invalid_rows = [(4, None), (5, [1.0, None]), (6, [math.nan]), (7, [-math.inf])]
    df = embeddings(
        spark, [*valid_rows, *invalid_rows, valid_rows[1], (None, [9.0, 9.0])]
    )
    vectors = search.quantize_embeddings(
        corpus.with_clashing_columns(df, "vector", "rank"), 2
    )
    quantized = {0: [2, -1], -1: [1], 2: [], 3: [-2, 4, 6]}
    actual = search.top_inner_products(vectors, vectors).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(quantized, quantized, 10)


def test_high_norm_vectors_are_valid_queries_and_candidates(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [0.5, 0.5]),
        (2, [3e6, 0.0]),
        (3, [-1.0, 4e9]),
        (4, [0.0, 0.0]),
    ]
    vectors = search.quantize_embeddings(embeddings(spark, rows), 1024)
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    actual = search.top_inner_products(vectors, vectors).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(quantized, quantized, 10)


def test_overflow_in_partial_sums_or_outside_top_k_does_not_affect_results(spark):
    large_value = 2**40
    quantized = {
        0: [large_value, large_value],
        1: [large_value + 1, -large_value],
        2: [-large_value, -large_value],
        3: [0, -1],
    }
    rows = [(vec_id, list(map(float, vector))) for vec_id, vector in quantized.items()]
    vectors = search.quantize_embeddings(embeddings(spark, rows), 1)
    actual = search.top_inner_products(vectors, vectors, k=2).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(quantized, quantized, 2)


@pytest.mark.parametrize("component", [1e10, -1e10, 1e30])
def test_overflow_in_top_k_score_raises(spark, component):
    vectors = search.quantize_embeddings(
        embeddings(spark, [(0, [1e10]), (1, [component])]), 2
    )
    with pytest.raises(Exception, match="overflows 64 bits"):
        search.top_inner_products(vectors, vectors).collect()


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df, empty_df = (
        search.quantize_embeddings(embeddings(spark, rows), 1)
        for rows in ([(1, [1.0])], [])
    )
    for query_df, candidate_df in (
        (non_empty_df, empty_df),
        (empty_df, non_empty_df),
        (empty_df, empty_df),
    ):
        assert search.top_inner_products(query_df, candidate_df).collect() == []


def test_nearest_embeddings_matches_equivalent_sql(spark, sample_folder):
    actual = queries.nearest_embeddings(spark, sample_folder)
    assert_same_rows(actual, expected_rows(sample_folder, "nearest_embeddings"))
