"""Pack documents into fixed-capacity training sequences, splitting only oversized documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from panelcast.llm.support import arrays
from panelcast.llm.support.documents import doc_id_as_long, clean_text
from panelcast.llm.support.workers import map_blocks
from panelcast.llm.tokens.best_two_fit import best_two_fit
from panelcast.llm.tokens.tokenizer import BLOCK_BYTES, Tokenizer
from panelcast.operators.joins import join_shuffled
from panelcast.runtime.scratch import stage

CAPACITY = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = (
    "length first_rank end_rank per_sequence first_sequence first_offset".split()
)


def token_pieces(
    documents: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split the result every `capacity` tokens.

    Returns `doc_id`, 0-based `piece`, `start` within the document, `length`, and `ids` as
    little-endian 32-bit integers. Null or empty text produces one piece containing `eos_id`. All
    rows are processed, including duplicates and rows with a null id; other columns are ignored.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        Tokenizer(tokenizer_path)
    )

    def tokenize_and_split(block: pa.RecordBatch) -> pa.RecordBatch:
        encoded = broadcast_tokenizer.value.encode(block["text"])
        lengths = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(lengths), eos_id
        ).astype("<u4")
        piece_counts = lengths // capacity + 1
        doc_idx = arrays.parent_indices(arrays.lengths_to_offsets(piece_counts))
        piece_idx = arrays.ranges(0, piece_counts)
        piece_lengths = np.minimum(
            lengths[doc_idx] + 1 - piece_idx * capacity, capacity
        )
        return pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": piece_lengths,
                "ids": arrays.binary_array(
                    ids, arrays.lengths_to_offsets(piece_lengths)
                ),
            }
        )

    return map_blocks(
        documents.select(doc_id_as_long(), clean_text()),
        tokenize_and_split,
        _PIECE_SCHEMA,
        BLOCK_BYTES,
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a 0-based `sequence_id` and a contiguous `offset` using best-two-fit.

    Packing is global across the corpus. Only the `length` histogram (at most `capacity` rows) is
    collected to the driver; the resulting plan maps the n-th piece of each length to a slot.
    Pieces of equal length are ranked by content hash, so the result does not depend on the
    partitioning.

    Duplicate rows and other columns are preserved, and empty input gives empty output. A length
    that is null, below 1 or above `capacity` raises an error.
    """
    df = pieces.select(
        col("length").cast("long").alias("length"), struct("*").alias("row")
    )
    df = stage(df, "pieces")
    histogram = {
        length or 0: count for length, count in df.groupBy("length").count().collect()
    }
    slots = broadcast(
        pieces.sparkSession.createDataFrame(_plan_slots(histogram, capacity))
    )

    assigned = _with_rank(df, histogram).join(slots, "length")
    assigned = assigned.filter("first_rank <= rank and rank < end_rank")
    sequence_id = expr("first_sequence + (rank - first_rank) div per_sequence")
    offset = expr("first_offset + (rank - first_rank) % per_sequence * length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _plan_slots(histogram: dict[int, int], capacity: int) -> pa.Table:
    """Build the packing plan: a rank range and its target position for each pattern and length."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_sequences in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            end_rank = next_rank[length] + count * num_sequences
            slots.append(
                (length, next_rank[length], end_rank, count, sequence_id, offset)
            )
            next_rank[length] = end_rank
            offset += count * length
        sequence_id += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _with_rank(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a 0-based `rank` within each length.

    To limit skew, a length with n rows is hashed into sqrt(n) groups. Each window partition then
    has about sqrt(n) rows, both when ranking within a group and when summing the group sizes.
    """
    group_counts = [
        (length, max(int(count**0.5), 1)) for length, count in histogram.items()
    ]
    columns = np.array(group_counts, np.int64).reshape(-1, 2).T
    groups = df.sparkSession.createDataFrame(
        pa.table(list(columns), ["length", "groups"])
    )
    salted = df.join(broadcast(groups), "length").withColumn("order", xxhash64("row"))
    salted = salted.withColumn("group", pmod("order", "groups"))

    group_sizes = salted.groupBy("length", "group").count()
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    group_offsets = group_sizes.select(
        "length", "group", preceding_rows.alias("before")
    )
    rank_in_group = (
        row_number().over(Window.partitionBy("length", "group").orderBy("order")) - 1
    )
    joined = join_shuffled(salted, group_offsets, ["length", "group"], "inner")
    return joined.select("length", "row", (col("before") + rank_in_group).alias("rank"))
