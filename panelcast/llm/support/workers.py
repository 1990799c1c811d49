"""Helpers for running vectorized code on size-limited blocks of rows in Spark's Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from panelcast.llm.support.arrays import lengths_to_offsets
from panelcast.llm.support.documents import clean_text
from panelcast.runtime.session import apply_performance_defaults, set_if_unset
from panelcast.runtime.workers import ship_package

MEGABYTE = 1 << 20

# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
_ROW_BYTES = 16
_ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * MEGABYTE)}


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to the workers once per application."""
    apply_performance_defaults(spark)
    set_if_unset(spark, _ARROW_DEFAULTS)
    ship_package(spark)


def release_memory() -> None:
    """Release unused pool memory. Reused workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, in order, into blocks with up to `max_bytes` in `column`.

    A row that exceeds the limit gets its own block.
    """
    release_memory()
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop_at_limit = (
                int(offsets.searchsorted(offsets[start] + remaining_bytes, "right")) - 1
            )
            stop = max(stop_at_limit, start if pending else start + 1)
            pending.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if stop < len(batch):
                block = pa.concat_batches(pending)
                pending = []
                remaining_bytes = max_bytes
                yield block
    if pending:
        yield pa.concat_batches(pending)


def text_blocks(arrays: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Rebatch text arrays into blocks of up to `max_bytes`. See `blocks`."""
    batches = (pa.record_batch({"text": texts}) for texts in arrays)
    return (block["text"] for block in blocks(batches, "text", max_bytes))


def map_text_blocks(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = MEGABYTE,
) -> Column:
    """Return a column that applies `func` to blocks of `text` in an Arrow UDF."""
    prepare_workers(spark)

    @arrow_udf(return_type)
    def process_blocks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, text_blocks(arrays, block_bytes))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a downstream filter.
    return process_blocks.asNondeterministic()(clean_text())


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int = MEGABYTE,
    column: str = "text",
) -> DataFrame:
    """Apply `func` to each block of rows and return the results as a DataFrame."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(func, blocks(batches, column, block_bytes)), schema
    )
