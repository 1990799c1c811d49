"""Join helpers that choose a strategy from actual row counts.

Spark's size estimates assume that an array has one element and that an explode adds no rows. It
therefore underestimates a packed or melted table a hundredfold and would broadcast gigabytes. No
join in this library relies on those estimates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

BROADCAST_ROWS_SETTING = "spark.panelcast.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
# A row with more bytes of string, binary or nested data than this counts as multiple rows.
BYTES_PER_ROW = 64

_ANY_PARTITION_COUNT = 2**31 - 1


def join_shuffled(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Sort-merge join two large tables with few rows per join key.

    A side that is already partitioned by `on` is not shuffled again.
    """
    return _join(left, right.hint("merge"), on, how)


def join_skewed(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large lookup table to a fact table whose join keys may be skewed.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a
    shuffle, and a lookup that was just aggregated by the join key needs none. A no-op coalesce
    makes Spark discard the known partitioning, at the cost of one extra shuffle of the lookup.
    """
    return join_shuffled(facts, lookup.coalesce(_ANY_PARTITION_COUNT), on, how)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    rows: int | None = None,
) -> DataFrame:
    """Broadcast join `lookup` if it is small enough, otherwise fall back to `join_skewed`.

    `rows` is an upper bound on the lookup's row count. If it is omitted, `weighted_row_count` runs
    eagerly, so a lookup that is expensive to compute should be staged first.
    """
    limit = int(
        facts.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    if (weighted_row_count(lookup) if rows is None else rows) <= limit:
        return _join(facts, broadcast(lookup), on, how)
    return join_skewed(facts, lookup, on, how)


def weighted_row_count(rows: DataFrame) -> int:
    """Return the row count, scaled up for wide rows so that a row limit also bounds byte size."""
    column_sizes = [
        coalesce(octet_length(rows[index].cast("string")).cast("bigint"), lit(0))
        for index, field in enumerate(rows.schema)
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        )
    ]
    row_count, total_bytes = rows.agg(
        count("*"), F.sum(sum(column_sizes, lit(0)))
    ).first()
    return max(row_count, (total_bytes or 0) // BYTES_PER_ROW)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Join, preserving the left column order instead of moving the join keys to the front."""
    joined = left.join(right, list(on), how)
    columns = list(dict.fromkeys([*left.columns, *joined.columns]))
    return (
        joined
        if columns == joined.columns
        else joined.selectExpr(*(f"`{c}`" for c in columns))
    )
