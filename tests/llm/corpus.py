"""Small test corpora built from synthetic text."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ren tus vo bel dra ny é ñu schö".split()
COMMON_WORDS = "the of and to in a".split()

# Synthetic edge cases: null and empty text, whitespace, special tokens, Unicode and long runs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  words ",
    "It's they'll I'M 'tis   x\n\n y  z  　 w\u0085 \x1c v \tend\n",
    "a <|endoftext|> b  <|endoftext|><|startoftext|>c <|ENDOFTEXT|>",
    "é. ΣΑΣ, İstanbul ǅ ＡＢＣ 日本語のテキスト 👩‍👩‍👧 \x00nul\x00 12,345.6",
    "a" * 301,
    "ab" * 150 + " " * 41 + "!" * 37,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words, `num_words` words in total."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    sentences = []
    while num_words > 0:
        length = min(rng.randint(4, 14), num_words)
        sentences.append(
            " ".join(generate_word() for _ in range(length)).capitalize() + "."
        )
        num_words -= length
    return " ".join(sentences)


def lower_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def frame_from_rows(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def frame(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return frame_from_rows(spark, enumerate(texts))


def with_clashing_columns(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `extra_columns` and columns that collide with the operators' internal column names."""
    internal_columns = (
        "row",
        "key",
        "count",
        "start",
        "spans",
        "words",
        "kept",
        "score",
        "odd.name",
    )
    return documents.withColumns(
        {name: lit("extra") for name in (*internal_columns, *extra_columns)}
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def sample_texts(folder: str) -> dict[int, str | None]:
    table = pq.read_table(os.path.join(folder, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def tokenizer_file(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
