"""File operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so paths resolve as they do in Spark on any file system.
Deletion is limited to directories that this module creates and their contents.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return posixpath.join(folder, *names)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return a local path for Python file I/O, or None if the file system is not local."""
    file_system, hadoop_path = _resolve(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def make_unique_folder(
    spark: SparkSession, parent: str, label: str, *, keep: bool
) -> str:
    """Create a uniquely named directory, deleted on application exit unless `keep` is set."""
    path = join(parent, f"{label}-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    if not keep:
        file_system.deleteOnExit(hadoop_path)
    return path


class ManagedFolder:
    """A directory created and owned by this instance, and therefore safe to delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _resolve(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def drain(self, max_batch_bytes: int) -> Iterator[tuple[list[str], bool]]:
        """Yield data files in `(paths, is_last)` batches, deleting each once it is consumed.

        A batch ends with the file that brings its size to `max_batch_bytes` or above.
        """
        statuses = self._file_system.listStatus(self._location)
        pending = [
            status
            for status in statuses
            if not status.getPath().getName().startswith(("_", "."))
        ]
        while pending:
            batch, total_bytes = [], 0
            while pending and total_bytes < max_batch_bytes:
                total_bytes += pending[-1].getLen()
                batch.append(pending.pop().getPath())
            yield [hadoop_path.toString() for hadoop_path in batch], not pending
            for hadoop_path in batch:
                self._file_system.delete(hadoop_path, False)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
