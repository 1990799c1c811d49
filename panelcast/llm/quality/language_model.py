"""Text scoring with a byte-level context tree and a word unigram baseline.

Both models assign a log probability to each key in a text: a byte n-gram or a 63-bit word hash.
The model tables grow with the corpus, so they stay distributed. Only the most frequent keys are
broadcast. The rest use a shuffle join, which is not skewed because it excludes the hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    log10,
    when,
)

from panelcast.llm.quality import context_tree
from panelcast.llm.support import arrays
from panelcast.llm.support.documents import (
    deduplicate_by_key,
    doc_id_as_long,
    clean_text,
)
from panelcast.llm.support.workers import MEGABYTE, blocks, map_blocks, prepare_workers
from panelcast.operators.joins import join_shuffled
from panelcast.runtime.scratch import Stage, stage, workspace

CONTEXT_BYTES = 5
UNIGRAM_SMOOTHING = 0.1
MAX_BROADCAST_KEYS = 1_500_000

_MAX_PENDING_KEYS = 1_000_000
# Word keys are negative; n-gram keys are non-negative.
_WORD_BIT = np.int64(-(2**63))
_END_OF_TEXT = _WORD_BIT
_SUM_COLUMNS = ("n_known", "base_score", "score")
_PARTIAL_SCORE_SCHEMA = (
    "doc_id long, training boolean, n_bytes long, n_tokens long, "
    "n_known long, base_score double, score double, rare array<long>"
)


def score_texts(
    documents: DataFrame, training: Column, depth: int = CONTEXT_BYTES
) -> DataFrame:
    """Train on the documents where `training` is true, then score all. A-Z are lowercased first.

    `score` is the context tree's log10 probability of the text's bytes and end marker, and
    `bits_per_byte` is the corresponding code length. `base_score` is the smoothed unigram model's
    log10 probability of the `n_tokens` tokens (words plus end marker). `n_known` counts those seen
    in training, and `train_tokens` is the total number of training tokens.

    A null or empty text consists of just the end marker. Without training data, every bit has
    probability 0.5. Rows with a null id are dropped and the rest are deduplicated by id. Other
    columns are ignored. Empty input produces empty output.
    """
    prepare_workers(documents.sparkSession)
    is_training = coalesce(training, lit(False)).alias("training")
    texts_df = deduplicate_by_key(
        documents.select(doc_id_as_long(), "text", is_training)
    ).withColumn("text", clean_text())
    with workspace(documents.sparkSession, "language-model") as keep:
        partial_counts_df = texts_df.mapInArrow(
            lambda batches: _count(batches, depth), "key long, count long"
        )
        counts_df = keep(
            partial_counts_df.groupBy("key").agg(F.sum("count").alias("count")),
            "counts",
        )

        words_df = counts_df.where("key < 0")
        train_tokens, vocab_size = words_df.selectExpr(
            "ifnull(sum(count), 0)", "count_if(count > 0)"
        ).first()
        unigram_prob = (col("count") + UNIGRAM_SMOOTHING) / (
            train_tokens + UNIGRAM_SMOOTHING * (vocab_size + 1)
        )
        ngrams_df = context_tree.with_log_probabilities(
            counts_df.where("key >= 0"), depth, keep
        )
        model_df = keep(ngrams_df, "grams").unionByName(
            words_df.withColumn("log10", log10(unigram_prob))
        )
        scores_df = stage(_apply_model(model_df, texts_df, depth, keep), "scores")

    bits_per_byte = -col("score") / log10(lit(2.0)) / (col("n_bytes") + 1)
    return scores_df.withColumns(
        {"train_tokens": lit(train_tokens).cast("long"), "bits_per_byte": bits_per_byte}
    )


def _keys(texts: pa.Array, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the word keys and the n-gram keys, each paired with per-text offsets."""
    data, offsets = arrays.flat_bytes(texts)
    lowercased = arrays.lower_ascii(data)
    words, word_offsets = arrays.split_words(lowercased, offsets)
    hashes = arrays.hash_strings(words).view(np.int64) | _WORD_BIT
    return [
        (
            np.insert(hashes, word_offsets[1:], _END_OF_TEXT),
            word_offsets + np.arange(len(word_offsets)),
        ),
        context_tree.extract_ngrams(arrays.binary_array(lowercased, offsets), depth),
    ]


def _count(batches: Iterable[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate training counts by key within a partition, flushing to bound memory use."""
    pending: list[pa.RecordBatch] = []
    for block in blocks(batches, "text", MEGABYTE):
        is_training = block["training"].to_numpy(zero_copy_only=False)
        for keys, offsets in _keys(block["text"], depth):
            pending.append(
                _sum_counts_by_key(
                    pa.array(keys), np.repeat(is_training, np.diff(offsets))
                )
            )
        if sum(map(len, pending[1:])) > _MAX_PENDING_KEYS:
            pending = [_sum_counts_by_key(*pa.concat_batches(pending).columns)]
            if len(pending[0]) > _MAX_PENDING_KEYS:
                yield pending.pop()
    if pending:
        yield _sum_counts_by_key(*pa.concat_batches(pending).columns)


def _sum_counts_by_key(keys: pa.Array, counts: np.ndarray | pa.Array) -> pa.RecordBatch:
    encoded = keys.dictionary_encode()
    sums = np.bincount(encoded.indices, counts).astype(np.int64)
    return pa.record_batch({"key": encoded.dictionary, "count": sums})


def _apply_model(
    model_df: DataFrame, texts_df: DataFrame, depth: int, keep: Stage
) -> DataFrame:
    is_frequent = col("count") >= _broadcast_count_threshold(model_df)
    lookup_table = model_df.where(is_frequent).select("key", "log10").toArrow()
    lookup_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        _FrequentKeys(lookup_table, depth)
    )
    partial_scores_df = map_blocks(
        texts_df,
        lambda block: lookup_broadcast.value.score(block),
        _PARTIAL_SCORE_SCHEMA,
    )
    partial_scores_df = keep(partial_scores_df, "partial")

    rare_keys_df = partial_scores_df.select("doc_id", explode("rare").alias("key"))
    matched_df = join_shuffled(
        rare_keys_df, model_df.where(~is_frequent), ["key"], "inner"
    )
    is_word = col("key") < 0
    rare_scores_df = matched_df.groupBy("doc_id").agg(
        count_if(is_word & (col("count") > 0)).alias("rare_n_known"),
        F.sum(when(is_word, col("log10"))).alias("rare_base_score"),
        F.sum(when(~is_word, col("log10"))).alias("rare_score"),
    )
    sum_exprs = [f"{name} + ifnull(rare_{name}, 0) as {name}" for name in _SUM_COLUMNS]
    joined_df = join_shuffled(
        partial_scores_df.drop("rare"), rare_scores_df, ["doc_id"]
    )
    return joined_df.selectExpr("doc_id", "training", "n_bytes", "n_tokens", *sum_exprs)


def _broadcast_count_threshold(model_df: DataFrame) -> int:
    """Return the lowest power-of-two count threshold selecting at most `MAX_BROADCAST_KEYS` keys."""
    bit_length_col = length(F.bin("count")).alias("digits")
    histogram = model_df.where("count > 0").groupBy(bit_length_col).count().collect()
    num_keys = 0
    for bit_length, count in sorted(histogram, reverse=True):
        num_keys += count
        if num_keys > MAX_BROADCAST_KEYS:
            return 2**bit_length
    return 1


class _FrequentKeys:
    """Broadcast lookup table for both models' frequent keys, all of which occur in training."""

    def __init__(self, table: pa.Table, depth: int):
        self._keys = table["key"].to_numpy()
        self._log10 = np.append(table["log10"].to_numpy(), 0.0)
        self._depth = depth

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._keys)

    def score(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each text's partial scores from its frequent keys and list the rest in `rare`."""
        key_counts = []
        hit_counts = []
        log_prob_sums = []
        rare_keys = []
        rare_text_indices = []
        for keys, offsets in _keys(block["text"], self._depth):
            lookup_indices = self._index.get_indexer(keys)
            missing = np.flatnonzero(lookup_indices < 0)
            key_counts.append(np.diff(offsets))
            hit_counts.append(
                key_counts[-1] - np.diff(np.searchsorted(missing, offsets))
            )
            log_prob_sums.append(arrays.list_sums(self._log10[lookup_indices], offsets))
            rare_keys.append(keys[missing])
            rare_text_indices.append(np.searchsorted(offsets, missing, "right") - 1)

        text_indices = np.concatenate(rare_text_indices)
        rare_offsets = arrays.lengths_to_offsets(
            np.bincount(text_indices, minlength=len(block))
        ).astype(np.int32)
        rare_values = np.concatenate(rare_keys)[np.argsort(text_indices, kind="stable")]
        return pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "training": block["training"],
                "n_bytes": key_counts[1] - 1,
                "n_tokens": key_counts[0],
                "n_known": hit_counts[0],
                "base_score": log_prob_sums[0],
                "score": log_prob_sums[1],
                "rare": pa.ListArray.from_arrays(rare_offsets, rare_values),
            }
        )
