"""Intermediate results, materialised on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.runtime import files
from panelcast.runtime.parquet import parquet_writer
from panelcast.runtime.session import setting_where_unset

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Target bytes per core in each batch yielded by `StagedTable.drain`.
SLICE_BYTES_PER_CORE = 128 * 1024 * 1024

Stage = Callable[[DataFrame, str], DataFrame]


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Only local sessions may leave it unconfigured; they fall back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="panelcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession, label: str, *, keep: bool = False) -> str:
    """Create a unique scratch directory on shared storage."""
    return files.make_unique_folder(
        spark, ensure_checkpoint_folder(spark), label, keep=keep
    )


def stage(frame: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise a DataFrame as Parquet and read it back, to avoid recomputing it on reuse."""
    return _write_and_read(
        frame, make_scratch_folder(frame.sparkSession, label), partition_by
    )


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a `stage` function whose tables are deleted when the context exits.

    Shuffle files are cleaned up after each write, without waiting for garbage collection.
    """
    folder = files.ManagedFolder(
        spark,
        files.join(ensure_checkpoint_folder(spark), f"{label}-{uuid.uuid4().hex}"),
    )

    def stage_in_workspace(frame: DataFrame, name: str) -> DataFrame:
        path = files.make_unique_folder(spark, folder.path, name, keep=True)
        with setting_where_unset(frame.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            return _write_and_read(frame, path, ())

    try:
        yield stage_in_workspace
    finally:
        folder.remove()


@dataclass(frozen=True)
class StagedTable:
    """Staged `rows` that are too large to store in full alongside the table derived from them."""

    rows: DataFrame
    _folder: files.ManagedFolder

    def drain(self) -> Iterator[tuple[DataFrame, bool]]:
        """Yield all rows in `(df, is_last)` batches, deleting each batch's files once consumed."""
        spark = self.rows.sparkSession
        batch_bytes = SLICE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        for paths, is_last in self._folder.drain(batch_bytes):
            yield spark.read.schema(self.rows.schema).parquet(*paths), is_last


@contextmanager
def draft(frame: DataFrame, label: str) -> Iterator[StagedTable]:
    """Stage a DataFrame until the context exits. Shuffle files are cleaned up after the write."""
    spark = frame.sparkSession
    folder = files.ManagedFolder(
        spark,
        files.join(ensure_checkpoint_folder(spark), f"{label}-{uuid.uuid4().hex}"),
    )
    try:
        with setting_where_unset(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            parquet_writer(frame).save(folder.path, mode="append")
        yield StagedTable(spark.read.schema(frame.schema).parquet(folder.path), folder)
    finally:
        folder.remove()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Use instead of `stage` to preserve partitioning and row order."""
    ensure_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def _write_and_read(
    frame: DataFrame, folder: str, partition_by: Sequence[str]
) -> DataFrame:
    path = files.join(folder, "rows")
    parquet_writer(frame).partitionBy(*partition_by).save(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
