"""The CSV dialect of the retail exports: UTF-8, header row, doubled quotes, no trimming."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file or folder. Without a schema, all header columns are read as strings.

    A file whose header does not match the schema fails rather than being read by position. Quoted
    fields may contain line breaks, so files are not splittable: deliver large tables as many files.
    Spark's parser normalizes the file's line separator to a line feed, even inside quoted fields.
    """
    reader = spark.read.options(
        **DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema=schema)


def csv_writer(df: DataFrame, line_sep: str = "\n") -> DataFrameWriter:
    """Return a CSV writer for the export dialect. Nulls are written as empty fields."""
    return df.write.format("csv").options(**DIALECT, lineSep=line_sep)
