"""Distributed ranking within groups of any size, without sorting a group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from panelcast.operators.joins import join_lookup
from panelcast.runtime.scratch import stage

TOP_K_FAN_IN = 64


def with_positions(
    df: DataFrame, keys: Sequence[str], predicate: Column | None = None
) -> DataFrame:
    """Rank each distinct `value` within its group in ascending order, weighted by `count`.

    Adds `position`, the total count of smaller values, and `group_size`. Values are
    range-partitioned and ranked in parallel; only the per-range totals are combined. The ranges are
    materialised first because their bounds are sampled and must be the same for both reads.

    `predicate` selects the rows that cover certain positions. It is applied to whole ranges first,
    so ranges without a matching position are pruned before the shuffle and sort.
    """
    predicate = lit(True) if predicate is None else predicate
    ranged_df = df.repartitionByRange(*keys, "value").withColumn(
        "_range", spark_partition_id()
    )
    ranged_df = stage(ranged_df, "ranges")
    range_keys = [*keys, "_range"]

    totals_df = (
        ranged_df.groupBy(range_keys)
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "position": _count_before(keys, "_range"),
                "group_size": F.sum("count").over(Window.partitionBy(*keys)),
            }
        )
    )
    offsets_df = totals_df.filter(predicate).select(
        *range_keys, "group_size", col("position").alias("_start")
    )
    offsets_df = stage(offsets_df, "range-starts")
    position = col("_start") + _count_before(range_keys, "value")
    ranked_df = join_lookup(ranged_df, offsets_df, range_keys, "inner").withColumn(
        "position", position
    )
    return ranked_df.filter(predicate).drop("_range", "_start")


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`; `order` must break all ties.

    Spark keeps only the top `k` per task before the shuffle. These are merged in two stages, so a
    group that spans a hundred thousand tasks does not send all its candidates to a single task.
    """
    ranked_df = df.withColumn("_bundle", spark_partition_id() % TOP_K_FAN_IN)
    for partition_keys in ([*keys, "_bundle"], keys):
        rank = row_number().over(Window.partitionBy(*partition_keys).orderBy(*order))
        ranked_df = ranked_df.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked_df.drop("_bundle")


def with_overall_rank(summary_df: DataFrame, *order: Column | str) -> DataFrame:
    """Add a global 1-based `rank`. Use on per-model or per-feature summaries, never per-series."""
    return summary_df.withColumn("rank", row_number().over(Window.orderBy(*order)))


def _count_before(keys: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("count").over(window), lit(0))
