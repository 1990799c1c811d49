"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder of the input tables. Its
result is written to shared storage as Parquet and read back as the next stage's `docs`, so losing
an executor never recomputes an earlier stage. All stages except the last preserve their input
columns, regardless of name, and every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from panelcast.llm import queries
from panelcast.llm.dedup.near_copies import drop_near_duplicates
from panelcast.llm.dedup.passages import remove_repeated_spans
from panelcast.llm.privacy.sanitise import sanitise
from panelcast.runtime.scratch import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows scored at least 0.7 by a quality classifier trained on the tables in `sf_dir`.

    Texts that are null or have no words are dropped. Duplicate rows and rows with a null id are
    scored like any other row.
    """
    input_df = docs.select("text", struct("*").alias("row"))
    scored = queries.train_quality_model(spark, sf_dir).with_scores(input_df)
    return scored.filter(col("score") >= queries.MIN_QUALITY_SCORE).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts that are null or have no words are all kept. Rows with a null id are dropped, and the
    rest are deduplicated by id.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each repeated span of at least 100 bytes.

    Null texts stay null, and documents that become empty are kept. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    return remove_repeated_spans(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII, and the terms that reveal it, with placeholders.

    No rows are dropped. Rows without PII, including those with null text, are unchanged.
    """
    return sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per document chunk.

    Every row is packed. A null or empty text produces only the end token.
    """
    return queries.packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
