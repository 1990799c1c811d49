"""Column expressions and helpers for document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    min_by,
    struct,
)


def clean_text() -> Column:
    """Return `text` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def doc_id_as_long() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep the row with the smallest `order_by` value (nulls last) for each non-null `key`.

    Keys are checked for duplicates first, so full rows are shuffled only when necessary.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    sort_key = struct(col(order_by).isNull(), col(order_by))
    return (
        df.groupBy(key).agg(min_by(struct("*"), sort_key).alias("row")).select("row.*")
    )


def with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the `row` struct. A non-null `text` replaces its text and updates any `n_chars`."""
    row_schema = df.schema["row"].dataType
    row = col("row").withField("text", coalesce(text, col("row.text")))
    if "n_chars" in row_schema.names:
        row = row.withField("n_chars", coalesce(length(text), col("row.n_chars")))
    return df.select(row.alias("row")).select("row.*")
