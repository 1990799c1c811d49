"""Parquet writer configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter

WIDE_TABLE_DOUBLES = 32
SMALL_DICTIONARY_BYTES = 16 * 1024

_WIDE_TABLE_OPTIONS = {
    "parquet.dictionary.page.size": SMALL_DICTIONARY_BYTES,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that limits dictionary size for tables with many double columns.

    Dictionaries for a hundred high-cardinality double columns exceed the CPU cache and save no
    space, so a small dictionary page forces an early fallback to plain encoding. Zstandard
    compresses the remaining repeated values.
    """
    writer = df.write.format("parquet")
    if sum(dtype == "double" for _, dtype in df.dtypes) < WIDE_TABLE_DOUBLES:
        return writer
    return writer.options(**_WIDE_TABLE_OPTIONS)
