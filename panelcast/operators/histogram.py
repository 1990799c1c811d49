"""Equal-width histograms, binned over each group's own value range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from panelcast.operators.joins import join_lookup
from panelcast.runtime.scratch import stage

BINS = 50


def histogram(df: DataFrame, group: str, value: str, bins: int = BINS) -> DataFrame:
    """Return one row per group and bin, including empty bins. The maximum falls in the last bin."""
    values = stage(
        df.select(group, col(value).alias("value")).dropna(), "histogram-values"
    )
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy(group).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    ranges = stage(ranges, "histogram-ranges")

    low = col("low")
    width = col("high") - col("low")
    scaled = try_divide(bins * (col("value") - low), width)
    bin_id = least(floor(scaled), lit(bins - 1)).cast("int")
    by_bin = join_lookup(values, ranges, [group]).groupBy(
        group, "low", "high", bin_id.alias("bin")
    )
    bin_counts = (
        by_bin.count()
        .groupBy(group, "low", "high")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )
    return bin_counts.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        group,
        "bin",
        (low + col("bin") * width / bins).alias("bin_start"),
        (low + (col("bin") + 1) * width / bins).alias("bin_end"),
        coalesce(try_element_at("counts", "bin"), lit(0)).alias("n"),
    )
