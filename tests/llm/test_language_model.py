from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panelcast.llm import queries
from panelcast.llm.quality import context_tree, language_model
from tests.llm import corpus


class ReferenceContextTree:
    """Bit-by-bit context-tree weighting (CTW). Each prediction is a ratio of root probabilities."""

    def __init__(self, depth: int):
        self.depth = depth
        # Per node: counts of zeros and ones, then the KT, children and weighted log probabilities.
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0, 0.0))

    def learn(self, text: str | None) -> None:
        for decision in self._decisions(text):
            self.nodes.update(self._updated_path(*decision))

    def log10(self, text: str | None) -> float:
        log_probs = (
            self._updated_path(prefix, context, bit)[prefix, b""][4]
            - self.nodes[prefix, b""][4]
            for prefix, context, bit in self._decisions(text)
        )
        return sum(log_probs) / math.log(10)

    def _decisions(self, text: str | None):
        content = b"\xff" * self.depth + (text or "").encode().lower() + b"\xff"
        for pos in range(self.depth, len(content)):
            bits = f"{content[pos]:08b}"
            for bit_index in range(8):
                yield bits[:bit_index], content[pos - self.depth : pos], int(
                    bits[bit_index]
                )

    def _updated_path(self, prefix: str, context: bytes, bit: int) -> dict:
        path, log_delta = {}, 0.0
        for offset in range(self.depth + 1):
            zeros, ones, log_kt, log_children, prev_log_weighted = self.nodes[
                prefix, context[offset:]
            ]
            log_kt += math.log(((zeros, ones)[bit] + 0.5) / (zeros + ones + 1))
            log_children += log_delta
            log_weighted = (
                np.logaddexp(log_kt, log_children) - math.log(2) if offset else log_kt
            )
            path[prefix, context[offset:]] = (
                zeros + 1 - bit,
                ones + bit,
                log_kt,
                log_children,
                log_weighted,
            )
            log_delta = log_weighted - prev_log_weighted
        return path


def expected_unigram_columns(texts: dict, is_training) -> dict[int, tuple]:
    tokens = {
        doc_id: [*corpus.lower_words(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token for doc_id in filter(is_training, texts) for token in tokens[doc_id]
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return {
        doc_id: (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            pytest.approx(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in doc_tokens
                )
            ),
        )
        for doc_id, doc_tokens in tokens.items()
    }


def actual_unigram_columns(rows) -> dict[int, tuple]:
    return {
        r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows
    }


@pytest.mark.parametrize(
    ("depth", "sent_keys", "shard_grams"),
    [(5, 10**6, 10**6), (5, 60, 200), (2, 60, 200)],
)
def test_scores_match_reference_implementation(
    spark, monkeypatch, depth, sent_keys, shard_grams
):
    monkeypatch.setattr(language_model, "MAX_BROADCAST_KEYS", sent_keys)
    monkeypatch.setattr(context_tree, "SHARD_GRAMS", shard_grams)
    texts = dict(
        enumerate(
            [
                *corpus.EDGE_CASE_TEXTS,
                *(corpus.generate_prose(seed, 40) for seed in range(8)),
            ]
        )
    )
    input_df = corpus.frame_from_rows(
        spark, [*texts.items(), (4, texts[4]), (None, "no id")]
    )
    documents = corpus.with_clashing_columns(input_df, "training", "n_tokens")
    scored = language_model.score_texts(
        documents, col("doc_id") % 3 != 0, depth
    ).collect()

    tree = ReferenceContextTree(depth)
    for doc_id, text in texts.items():
        if doc_id % 3:
            tree.learn(text)
    assert len(scored) == len(texts)
    assert {row.doc_id: row.score for row in scored} == pytest.approx(
        {doc_id: tree.log10(text) for doc_id, text in texts.items()}
    )
    assert actual_unigram_columns(scored) == expected_unigram_columns(
        texts, lambda doc_id: doc_id % 3
    )


def test_held_out_text_has_fewer_bits_per_byte_than_reversed_text(spark):
    held_out = corpus.generate_prose(2, 200)
    documents = corpus.frame(
        spark, [corpus.generate_prose(1, 200_000), held_out, held_out[::-1]]
    )
    scored = corpus.collect_by_id(
        language_model.score_texts(documents, col("doc_id") == 0)
    )
    assert scored[1].bits_per_byte < 2 and scored[2].bits_per_byte > 8


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = language_model.score_texts(
        corpus.frame(spark, ["abc", None]), lit(None)
    ).collect()
    assert [(row.bits_per_byte, row.n_known) for row in scored] == [
        (pytest.approx(8), 0)
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert (
        language_model.score_texts(corpus.frame(spark, []), lit(True)).collect() == []
    )


def test_context_tree_outperforms_unigram_model_on_held_out_texts(spark, sample_folder):
    folder = os.path.join(os.path.dirname(sample_folder), "sf0.01")
    held_out = queries.language_model_scores(spark, folder).filter("held_out")
    tree_score, unigram_score = held_out.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert tree_score > unigram_score


def test_query_scores_sample_corpus(spark, sample_folder):
    def is_training(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 10 != 0

    rows = queries.language_model_scores(spark, sample_folder).collect()
    expected = expected_unigram_columns(corpus.sample_texts(sample_folder), is_training)
    assert actual_unigram_columns(rows) == expected
    assert all(
        row.held_out != is_training(row.doc_id) and row.score < 0 for row in rows
    )
