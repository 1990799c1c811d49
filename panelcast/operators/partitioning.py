"""Partition sizing to maintain parallelism on tables that are small to scan but large to process.

A large table is deduplicated with a map-side combine, so heavily duplicated keys are reduced
before the shuffle. That plan performs poorly on a small table: the scan has few tasks, and adaptive
query execution (AQE) coalesces the shuffle into one partition just before each row explodes into
hundreds. Small tables are therefore repartitioned across the cores first, and deduplication then
needs no additional shuffle.

Melted rows are sorted within their packed rows' partitions, so partitions are sized by cell count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# A table up to this size fits in a single task, so key skew is not a concern.
SMALL_TABLE_BYTES = 256 * 1024 * 1024
MIN_BYTES_PER_COLUMN_SCAN = 1024 * 1024
MAX_COLUMN_SCANS = 8
MAX_PARTITION_CELLS = 1_000_000
# Counting the rows of a table this small would cost more time than it could save.
UNCOUNTED_TABLE_BYTES = 2 * 1024 * 1024


def is_small_table(df: DataFrame) -> bool:
    """Return whether a table, as loaded by a reader, is known to be small on disk."""
    return _file_bytes(df) <= SMALL_TABLE_BYTES


def column_scan_count(df: DataFrame) -> int:
    """Return the number of scans to split a wide table's columns across.

    A small Parquet file often has one row group, which would otherwise be decoded by a single task.
    """
    if not is_small_table(df):
        return 1
    file_count = sum(path.endswith(".parquet") for path in df.inputFiles())
    if file_count == 0:
        return 1
    scans_by_size = _file_bytes(df) // MIN_BYTES_PER_COLUMN_SCAN
    return max(min(scans_by_size, MAX_COLUMN_SCANS) // file_count, 1)


def row_count_for_partitioning(df: DataFrame) -> int:
    """Return the row count, or 0 if the table is small enough for one partition per core."""
    return df.count() if _file_bytes(df) > UNCOUNTED_TABLE_BYTES else 0


def partitions_per_core(rows: DataFrame, cell_count: int) -> int:
    """Return partitions per core as a power of two, so similar-sized tables join co-partitioned."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return 2 ** math.ceil(math.log2(max(cell_count / MAX_PARTITION_CELLS / cores, 1)))


def spread(rows: DataFrame, keys: Sequence[str], cell_count: int = 0) -> DataFrame:
    """Repartition by `keys`, sized by `cell_count`. An explicit count prevents AQE coalescing."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * partitions_per_core(rows, cell_count), *keys)


def _file_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
