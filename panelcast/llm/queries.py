"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains `documents`, `labels` and `embeddings`. Large outputs are replaced by digests so
that two runs can be compared cheaply. Tokenizer files are loaded from `tokenizer_folder`, which
defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    octet_length,
    sha2,
    size,
    transform,
)

from panelcast.llm import search
from panelcast.llm.dedup import passages
from panelcast.llm.dedup.near_copies import find_near_duplicate_groups
from panelcast.llm.privacy.patterns import PII_KINDS
from panelcast.llm.privacy.sanitise import with_sensitive_spans
from panelcast.llm.quality.classifier import QualityModel, fit_quality_model
from panelcast.llm.quality.language_model import score_texts
from panelcast.llm.quality.rules import apply_host_quality_rules
from panelcast.llm.support.documents import clean_text
from panelcast.llm.tokens import byte_bpe, packing
from panelcast.llm.tokens.tokenizer import with_token_counts
from panelcast.operators.joins import join_lookup
from panelcast.runtime import files

TOKEN_LIMIT = 512
END_OF_DOCUMENT = 0
MIN_QUALITY_SCORE = 0.7


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the 2,048-token training sequences."""
    return packing_layout(read_table(spark, folder, "documents"), tokenizer_folder)


def packing_layout(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize and pack `documents`, replacing each chunk's token ids with `ids_crc32`."""
    chunks_df = _token_pieces(documents, tokenizer_folder)
    return packing.pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def training_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Build the packed training sequences with their token ids and document start offsets."""
    chunks_df = _token_pieces(read_table(spark, folder, "documents"), tokenizer_folder)
    return packing.assemble_sequences(packing.pack(chunks_df))


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each text's token count and digests of its token ids and decoded bytes."""
    path = _tokenizer_path(tokenizer_folder, "byte_bpe_multi_50k.tiktoken")
    vocabulary = byte_bpe.Vocabulary.read(path)
    return byte_bpe.with_round_trip(
        read_table(spark, folder, "documents"), vocabulary
    ).select(
        "doc_id",
        expr("length(round_trip.ids) div 4").alias("n_tokens"),
        sha2("round_trip.ids", 256).alias("ids_sha256"),
        sha2("round_trip.decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each text's context-tree and unigram log probabilities, with a 10% holdout."""
    scores_df = score_texts(
        read_table(spark, folder, "documents"), training=_assign_fold(10) != 0
    )
    return scores_df.select(
        "doc_id",
        (~col("training")).alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 75% Jaccard similarity of five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each text's duplicate passages (at least 100 bytes) and hash the remaining bytes."""
    spans_df = passages.with_repeated_spans(read_table(spark, folder, "documents"))
    return spans_df.select(
        "doc_id",
        _byte_count(),
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) as n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2(passages.bytes_outside_spans(), 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each text's bytes and tokens, and flag texts over the 512-token context limit."""
    tokenizer_path = _tokenizer_path(tokenizer_folder, "byte_bpe_50k.json")
    return with_token_counts(
        read_table(spark, folder, "documents"), tokenizer_path
    ).select(
        "doc_id",
        _byte_count(),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's quality score and predicted label (threshold 0.7), with a 25% holdout."""
    scores_df = train_quality_model(spark, folder).with_scores(
        read_table(spark, folder, "documents")
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", predicted
    )


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train with the positives in `labels` as the trusted set and all documents as unlabelled.

    Held-out documents are excluded from both sets.
    """
    train_df = read_table(spark, folder, "documents").filter(~_is_quality_holdout())
    positive_ids_df = (
        read_table(spark, folder, "labels").filter(col("quality") == 1).select("doc_id")
    )
    return fit_quality_model(
        join_lookup(train_df, positive_ids_df, ["doc_id"], "left_semi"), train_df
    )


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and rule results, using `source` as the host."""
    results_df = apply_host_quality_rules(
        read_table(spark, folder, "documents"), col("source")
    )
    return results_df.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "host_failure_rate", "host_rejected"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding.

    Embeddings are quantized in steps of 1/1024.
    """
    vectors_df = search.quantize_embeddings(
        read_table(spark, folder, "embeddings"), scale=1024
    )
    return search.top_inner_products(
        vectors_df.filter(col("vec_id") % 100 == 0), vectors_df, k=10
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count each text's PII matches by kind and list all spans that sanitising would mask."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_sensitive_spans(documents).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(serialise_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        serialise_spans(col("spans")).alias("spans"),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def _tokenizer_path(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _is_quality_holdout() -> Column:
    return _assign_fold(4) == 2


def _token_pieces(documents: DataFrame, tokenizer_folder: str | None) -> DataFrame:
    tokenizer_path = _tokenizer_path(tokenizer_folder, "word_bpe_49k.json")
    return packing.token_pieces(documents, tokenizer_path, END_OF_DOCUMENT)


def _byte_count() -> Column:
    return octet_length(clean_text()).cast("long").alias("n_bytes")
