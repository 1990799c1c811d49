"""Exact substring deduplication with suffix arrays.

1. Assign a content-defined anchor to every window of the match length. A window whose anchor occurs
   only once in the corpus is unique, which rules out most of the text without shuffling it.
2. Shuffle the remaining windows as text fragments, sharded by anchor. Windows with a hot anchor are
   hash-partitioned individually instead, so that every shard fits in one task.
3. Add each shard's fragments to a `SuffixIndex` in batches, in corpus order.
4. Merge the matches into spans. Hashes are only used for sharding; matching always compares bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.dedup.anchors import RUN_SCHEMA, anchor_runs
from panelcast.llm.dedup.suffix_index import SuffixIndex
from panelcast.llm.dedup.tallies import with_key_totals
from panelcast.llm.support import arrays
from panelcast.llm.support.documents import (
    deduplicate_by_key,
    doc_id_as_long,
    clean_text,
    with_text,
)
from panelcast.llm.support.workers import MEGABYTE, blocks, map_blocks
from panelcast.operators.joins import join_lookup, join_shuffled
from panelcast.runtime.scratch import Stage, stage, workspace

MATCH_BYTES = 100
SHARD_WINDOWS = 1 << 18
BATCH_BYTES = 1 << 18

_SCAN_BYTES = 16 * MEGABYTE
_FRAGMENT_ROWS = 20_000
_MAX_CACHED_FRAGMENTS = 300_000
_BY_WINDOW = -1
_FRAGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "content": pa.binary(),
    }
)


class _Match(NamedTuple):
    """A fragment already known to be a duplicate, so its content is omitted."""

    shard: int
    doc_id: int
    start: int
    end: int
    content: None = None


def with_repeated_spans(documents: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """Add `spans`: the maximal byte ranges covered by repeated substrings of `length` bytes.

    A substring is repeated if it also occurs in a document with a smaller id, or starts earlier in
    the same document (overlap is allowed). Spans have a `start` and an exclusive `end`, as UTF-8
    byte offsets. Texts that are null, empty or shorter than `length` have no spans. Rows with a
    null id are dropped, and the rest are deduplicated by id. Other columns are preserved. Empty
    input gives empty output.
    """
    if length < 8:
        raise ValueError("a match must have at least 8 bytes")
    documents = deduplicate_by_key(documents.drop("spans"))
    texts = documents.select(
        doc_id_as_long(), clean_text().cast("binary").alias("text")
    )
    with workspace(documents.sparkSession, "passages") as keep:
        candidates = join_shuffled(
            texts, _find_candidate_runs(texts, length, keep), ["doc_id"], "inner"
        )
        fragments = candidates.mapInArrow(
            partial(_extract_fragments, length=length),
            from_arrow_schema(_FRAGMENT_SCHEMA),
        )
        shards = fragments.repartition("shard").sortWithinPartitions(
            "shard", "doc_id", "start"
        )
        matches = shards.mapInArrow(
            partial(_find_matches, length=length), "doc_id long, start long, end long"
        )
        spans = stage(_merge_into_spans(matches), "spans")
    joined = join_lookup(documents, spans, ["doc_id"])
    return joined.withColumn("spans", coalesce("spans", array()))


def remove_repeated_spans(documents: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """Return the documents from `with_repeated_spans` with their spans removed from `text`.

    Partially covered characters are removed entirely. A fully duplicated document is retained with
    empty text. `n_chars` is updated when the text changes; all other columns are unchanged.
    """
    rows = documents.select("doc_id", "text", struct("*").alias("row"))
    annotated = with_repeated_spans(rows, length).withColumn(
        "spans", _expand_to_char_boundaries()
    )
    deduplicated_text = when(size("spans") > 0, bytes_outside_spans().cast("string"))
    return with_text(
        annotated.withColumn("shortened", deduplicated_text), col("shortened")
    )


def bytes_outside_spans() -> Column:
    """Return the bytes of `text` not covered by `spans`."""

    def remove_spans(content: Column) -> Column:
        starts = array_prepend("spans.end", lit(0).cast("long"))
        ends = array_append("spans.start", F.length(content).cast("long"))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    return _apply_to_text_bytes(remove_spans)


def _find_candidate_runs(texts: DataFrame, length: int, keep: Stage) -> DataFrame:
    """Return each document's `runs` of windows with a repeated anchor, each assigned a shard."""
    runs = map_blocks(
        texts, partial(anchor_runs, length=length), RUN_SCHEMA, _SCAN_BYTES
    )
    repeated = with_key_totals(runs).where(col("total") != col("windows"))
    repeated = repeated.withColumn("hot", col("total") > SHARD_WINDOWS).drop(
        "tally", "total"
    )
    repeated = keep(repeated, "runs")

    window_count, hot_count = repeated.agg(F.sum("windows"), count_if("hot")).first()
    shard_count = (window_count or 0) // SHARD_WINDOWS + 1
    hot_keys = repeated.where("hot").select("key", "hot").distinct()
    flagged_runs = join_lookup(repeated.drop("hot"), hot_keys, ["key"], rows=hot_count)
    shard = when(col("hot"), _BY_WINDOW).otherwise(pmod("key", lit(shard_count)))
    sorted_runs = sort_array(
        collect_list(struct("start", "windows", shard.alias("shard")))
    )
    return flagged_runs.groupBy("doc_id").agg(
        sorted_runs.alias("runs"), lit(shard_count).alias("shards")
    )


def _extract_fragments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text", _SCAN_BYTES):
        fragments = _merge_overlapping_matches(
            _extract_block_fragments(block.sort_by("doc_id"), length)
        )
        while rows := list(islice(fragments, _FRAGMENT_ROWS)):
            yield pa.record_batch(list(zip(*rows)), schema=_FRAGMENT_SCHEMA)


def _extract_block_fragments(block: pa.RecordBatch, length: int) -> Iterator[tuple]:
    """Yield each run's text, or a match without content if the block has already emitted it."""
    seen: set[bytes] = set()
    shard_count = block["shards"][0].as_py()

    def emit(shard: int, doc_id: int, start: int, content: bytes) -> Iterator[tuple]:
        if content in seen:
            yield -1 - doc_id % shard_count, doc_id, start, start + len(content), None
        elif shard != _BY_WINDOW:
            yield shard, doc_id, start, start + len(content), content
        else:
            for offset in range(len(content) - length + 1):
                window = content[offset : offset + length]
                yield from emit(
                    zlib.crc32(window) % shard_count, doc_id, start + offset, window
                )
        if len(seen) >= _MAX_CACHED_FRAGMENTS:
            seen.clear()
        seen.add(content)

    for doc_id, text, runs in zip(
        block["doc_id"].to_pylist(), block["text"], block["runs"]
    ):
        content = text.as_py()
        fields = map(runs.values.field, ("start", "windows", "shard"))
        for start, window_count, shard in zip(
            *(field.to_numpy().tolist() for field in fields)
        ):
            yield from emit(
                shard, doc_id, start, content[start : start + window_count + length - 1]
            )


def _merge_overlapping_matches(fragments: Iterable[tuple]) -> Iterator[tuple]:
    """Merge overlapping known matches into one row, regardless of how many windows they cover."""
    pending = None
    for fragment in fragments:
        shard, doc_id, start, end, content = fragment
        if content is not None:
            yield fragment
        elif pending and pending.doc_id == doc_id and start <= pending.end:
            pending = _Match(shard, doc_id, pending.start, end)
        else:
            if pending:
                yield pending
            pending = _Match(shard, doc_id, start, end)
    if pending:
        yield pending


def _find_matches(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated ranges from fragments sorted by shard. Negative shards hold known matches."""
    index, indexed_shard = None, None
    for block in blocks(batches, "content", BATCH_BYTES):
        shards = block["shard"].to_numpy()
        bounds = [*np.flatnonzero(arrays.differs_from_previous(shards)), len(block)]
        for start, stop in pairwise(bounds):
            if shards[start] < 0:
                yield block[start:stop].select(["doc_id", "start", "end"])
                continue
            if shards[start] != indexed_shard:
                index = SuffixIndex(length)
                indexed_shard = shards[start]
            yield _match_batch(index, block[start:stop])


def _match_batch(index: SuffixIndex, batch: pa.RecordBatch) -> pa.RecordBatch:
    text, offsets = arrays.flat_bytes(batch["content"])
    starts = arrays.ranges(offsets[:-1], np.diff(offsets) - index.depth + 1)
    repeated_starts = starts[index.add(text, starts)]
    is_run_start = arrays.differs_from_previous(
        repeated_starts - np.arange(len(repeated_starts))
    )
    first_starts = repeated_starts[is_run_start]
    last_starts = repeated_starts[np.roll(is_run_start, -1)]
    fragment_indices = np.searchsorted(offsets, first_starts, "right") - 1
    shift = batch["start"].to_numpy()[fragment_indices] - offsets[fragment_indices]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(fragment_indices),
            "start": first_starts + shift,
            "end": last_starts + shift + index.depth,
        }
    )


def _merge_into_spans(matches: DataFrame) -> DataFrame:
    """Collect each document's matches into `spans`, merging overlapping, nested or adjacent ones."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = col("start") > prev_max_end
    with_span_ids = matches.withColumn("span", count_if(is_new_span).over(doc_window))
    bounds = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = with_span_ids.groupBy("doc_id", "span").agg(bounds.alias("bounds"))
    return spans.groupBy("doc_id").agg(
        sort_array(collect_list("bounds")).alias("spans")
    )


def _apply_to_text_bytes(func) -> Column:
    """Apply `func` to the text's bytes, copying them only once however often it references them."""
    return transform(array(clean_text().cast("binary")), func)[0]


def _expand_to_char_boundaries() -> Column:
    """Return `spans` expanded outwards to the nearest UTF-8 character boundaries."""

    def expand_spans(content: Column) -> Column:
        def find_boundary(offset: Column, direction: int) -> Column:
            positions = (offset + direction * step for step in range(4))
            return coalesce(
                *(when(~is_continuation_byte(pos), pos) for pos in positions)
            )

        def is_continuation_byte(offset: Column) -> Column:
            return content.substr(offset + 1, lit(1)).between(b"\x80", b"\xbf")

        return transform(
            "spans",
            lambda span: struct(
                find_boundary(span["start"], -1).alias("start"),
                find_boundary(span["end"], 1).alias("end"),
            ),
        )

    return _apply_to_text_bytes(expand_spans)
