"""Validation, gap filling and summaries for long panels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    try_divide,
)

from panelcast.keys import SERIES, SERIES_DAY
from panelcast.operators.joins import join_shuffled


def filter_labelled(panel: DataFrame) -> DataFrame:
    """Return the rows with non-null `units_sold`."""
    return panel.filter(col("units_sold").isNotNull())


def densify(panel: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Add a null-filled row for each missing day between a series' first and last date."""
    spans_df = panel.groupBy(*keys).agg(
        sequence(F.min("date"), F.max("date")).alias("dates")
    )
    date_spine_df = spans_df.select(*keys, explode("dates").alias("date"))
    return join_shuffled(date_spine_df, panel, [*keys, "date"])


def count_rows_per_day(df: DataFrame, date_col: str = "date") -> dict[date, int]:
    """Collect the row count for each date present. The result size is bounded by the date range."""
    return dict(df.groupBy(date_col).count().collect())


def require_unique(df: DataFrame, keys: Sequence[str] = SERIES_DAY) -> None:
    """Raise `ValueError` if there are duplicate keys."""
    if duplicate := df.groupBy(*keys).count().filter(col("count") > 1).first():
        raise ValueError(
            f"{', '.join(keys)} do not identify a row: {duplicate.asDict()}"
        )


def summarise(panel: DataFrame) -> DataFrame:
    """Return a one-row summary of the labelled rows: counts, date range and sales statistics."""
    series_stats_df = (
        filter_labelled(panel)
        .groupBy(SERIES)
        .agg(
            count("*").alias("n"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min("units_sold").alias("min_units"),
            F.max("units_sold").alias("max_units"),
            F.sum("units_sold").alias("total"),
        )
    )
    return series_stats_df.agg(
        coalesce(F.sum("n"), lit(0)).alias("n_rows"),
        count("*").alias("n_series"),
        count_distinct("store_id").alias("n_stores"),
        count_distinct("product_id").alias("n_products"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min("min_units").alias("min_units"),
        F.max("max_units").alias("max_units"),
        try_divide(F.sum("total"), F.sum("n")).alias("mean_units"),
    )
