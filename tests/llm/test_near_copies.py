from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from pyspark.sql.functions import col

from panelcast.llm import queries
from panelcast.llm.dedup import camps, near_copies
from panelcast.llm.dedup.components import find_connected_components
from panelcast.llm.dedup.minhash import SimilarityConfig
from panelcast.llm.dedup.tiles import spanning_links
from panelcast.runtime.scratch import stage
from tests.llm import corpus


def brute_force_groups(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = corpus.lower_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    roots = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b]) if roots[a] != roots[b] else 0
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def actual_groups(documents) -> list[tuple]:
    return sorted(
        map(tuple, near_copies.find_near_duplicate_groups(documents).collect())
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


def test_signatures_within_hamming_radius_always_share_an_lsh_key():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    signature = rng.integers(0, 2**16, config.symbols, np.uint16)

    def shares_key(diff_mask: np.ndarray) -> bool:
        keys = config.keys(np.stack([signature, signature ^ diff_mask]))
        return bool((keys[0] == keys[1]).any())

    two_diffs_per_chunk = np.arange(config.symbols) % 5 < 2
    assert two_diffs_per_chunk.sum() == config.radius + 1 and not shares_key(
        two_diffs_per_chunk
    )
    for restored_pos in np.flatnonzero(two_diffs_per_chunk):
        assert shares_key(
            two_diffs_per_chunk & (np.arange(config.symbols) != restored_pos)
        )
        assert shares_key(rng.permutation(config.symbols) < config.radius)


def test_signature_distance_is_binomial_in_jaccard_distance():
    config = SimilarityConfig()
    rng = np.random.default_rng(1)
    distances = []
    for _ in range(3000):
        union = rng.integers(0, 2**64, 80, np.uint64)
        a, b = (
            np.frombuffer(config.signature(s), "<u2") for s in (union[:70], union[10:])
        )
        distances.append(np.count_nonzero(a != b))
    assert (
        abs(np.mean(distances) - 40) < 0.4 and abs(np.std(distances) - 30**0.5) < 0.25
    )


def test_groups_edge_case_long_duplicate_and_near_threshold_rows(spark):
    rng = random.Random(2)
    long_text = corpus.generate_prose(1, 30_000)
    texts = dict(enumerate([*corpus.EDGE_CASE_TEXTS, None, "", "ONE\n", "É", "é"], -4))
    for prefix, first_id, sizes in (("at", 100, (40, 30)), ("below", 200, (43, 32))):
        for offset, size in enumerate(sizes):
            texts[first_id + offset] = " ".join(f"{prefix}{n}" for n in range(size + 4))
    texts |= {301: long_text, 300: apply_random_edits(long_text, 400, rng)}
    rows = [*texts.items(), (100, texts[100]), (None, "one")]
    documents = corpus.with_clashing_columns(
        corpus.frame_from_rows(spark, rows), "component_id", "node"
    )
    assert actual_groups(documents) == brute_force_groups(texts)


def test_groups_dense_clusters_chains_and_boilerplate_across_tiles(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(camps, "SLICE_DOCUMENTS", 24)
    rng = random.Random(3)
    original = corpus.generate_prose(4, 150)
    boilerplate = corpus.generate_prose(5, 60)
    dense_cluster = [
        apply_random_edits(original, rng.randint(1, 6), rng) for _ in range(250)
    ]
    boilerplate_texts = [
        f"{corpus.generate_prose(100 + n, rng.randint(1, 60))} {boilerplate}"
        for n in range(200)
    ]
    edit_chain = [corpus.generate_prose(6, 150)]
    for _ in range(60):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, rng))
    all_texts = [
        *dense_cluster,
        *boilerplate_texts,
        *edit_chain,
        *[dense_cluster[0]] * 250,
    ]
    texts = dict(zip(rng.sample(range(10**9), len(all_texts)), all_texts))
    assert actual_groups(
        corpus.frame_from_rows(spark, texts.items())
    ) == brute_force_groups(texts)


def test_candidate_count_stays_linear_with_shared_boilerplate(spark, monkeypatch):
    candidate_counts = []

    def spanning_links_spy(candidates, similarity):
        candidate_counts.append(candidates.count())
        return spanning_links(candidates, similarity)

    monkeypatch.setattr(near_copies, "spanning_links", spanning_links_spy)
    boilerplate = corpus.generate_prose(5, 100)
    texts = {
        n: f"{corpus.generate_prose(100 + n // 2, 50)} {boilerplate} end{n}"
        for n in range(600)
    }
    groups = actual_groups(corpus.frame_from_rows(spark, texts.items()))
    assert [component for _, _, component, _ in groups] == [n // 2 * 2 for n in texts]
    assert sum(candidate_counts) < 4 * len(texts)


def test_connected_components_converge_quickly_on_long_shuffled_path(spark):
    nodes = random.Random(4).sample(range(500), 500)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "node long, parent long")
    steps = []
    parents = find_connected_components(
        edges, lambda df, name: steps.append(name) or stage(df, name)
    )
    assert (
        parents.count() == parents.filter(col("parent") == 0).distinct().count() == 499
    )
    assert len(steps) < 25


def test_query_matches_brute_force_on_sample_corpus(spark, sample_folder):
    actual = sorted(map(tuple, queries.near_duplicates(spark, sample_folder).collect()))
    assert actual == brute_force_groups(corpus.sample_texts(sample_folder))
