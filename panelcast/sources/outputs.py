"""The output folder for a job's tables, files and summary reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.runtime import files, scratch
from panelcast.runtime.parquet import parquet_writer
from panelcast.sources.csv_files import csv_writer, read_csv
from panelcast.sources.keyed_table import KeyedTable

logger = logging.getLogger(__name__)

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class JobOutput:
    """A job's output folder. Defaults to a new folder on shared storage.

    Each table has its own subfolder, and a rerun overwrites only those subfolders. Everything else
    in the output folder is preserved.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or scratch.make_scratch_folder(spark, "output", keep=True)
        logger.info("writing to %s", self.folder)

    def path(self, name: str) -> str:
        if not name.strip(".") or "/" in name:
            raise ValueError(f"{name!r} does not name an entry of the output folder")
        return files.join(self.folder, name)

    def write_table(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return the written rows."""
        parquet_writer(df).partitionBy(*partition_by).save(
            self.path(name), mode="overwrite"
        )
        return self._read_like(df, name)

    def write_draft(
        self,
        staged_table: scratch.StagedTable,
        transform: Callable[[DataFrame], DataFrame],
        name: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Apply a row-wise `transform` to a staged table and write the result like `write_table`.

        The staged table is deleted incrementally as the output is written, so peak storage is only
        slightly more than one copy of the data.
        """
        for index, (chunk_df, is_last) in enumerate(staged_table.drain()):
            writer = parquet_writer(transform(chunk_df)).option(_MARK_SUCCESS, is_last)
            mode = "append" if index else "overwrite"
            writer.partitionBy(*partition_by).save(self.path(name), mode=mode)
        return self._read_like(transform(staged_table.rows), name)

    def write_csv(self, df: DataFrame, name: str) -> DataFrame:
        """Write a folder of CSV files, each with a header, and return the written rows."""
        csv_writer(df).save(self.path(name), mode="overwrite")
        return read_csv(self.spark, self.path(name), df.schema)

    def keyed_table(
        self, name: str, schema: str, key: Sequence[str], day: str = "date"
    ) -> KeyedTable:
        """Return a table that later runs update incrementally rather than overwrite."""
        return KeyedTable(self.spark, self.path(name), schema, key, day)

    def report(self, name: str, summary: DataFrame | dict | list) -> None:
        """Log a few metrics or a small summary DataFrame, and save them as reports/<name>.json."""
        if isinstance(summary, DataFrame):
            summary = [row.asDict() for row in summary.collect()]
        text = json.dumps(summary, default=str, ensure_ascii=False)
        logger.info("%s: %s", name, text)
        files.write_text(
            self.spark, files.join(self.path("reports"), f"{name}.json"), text + "\n"
        )

    def _read_like(self, df: DataFrame, name: str) -> DataFrame:
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )
