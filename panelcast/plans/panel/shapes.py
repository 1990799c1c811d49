"""Reshaping of the wide inputs into typed long-format tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from panelcast.keys import SERIES, SERIES_DAY
from panelcast.operators.packed import PackedPanel
from panelcast.operators.panel import filter_labelled
from panelcast.operators.split import TimeSplit
from panelcast.operators.weather import with_weather
from panelcast.sources.retail import RetailData


def melt_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot sales to one row per series and day; non-numeric or non-finite values become null."""
    return RetailData(spark, folder).sales.melt()


def melt_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot weather to one row per store and day, leaving the reported values unchanged."""
    return RetailData(spark, folder).weather.melt()


def dimension_fanout_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join sales to both dimensions, fanning out each row per matching category and region."""
    data = RetailData(spark, folder)
    panel = data.sales.pack().per_series(
        data.products.attach_each, data.stores.attach_each
    )
    return panel.melt().select(*SERIES_DAY, "category", "region", "units_sold")


def series_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series with its category and region lists and its join fan-out factor."""
    data = RetailData(spark, folder)
    series = data.stores.attach_list(data.products.attach_list(data.sales.grid().frame))
    fanout = lit(1)
    for dimension in (data.products, data.stores):
        series = dimension.attach_row_count(series, f"{dimension.label}_rows")
        fanout *= coalesce(f"{dimension.label}_rows", lit(1))
    return series.select(
        *SERIES,
        col("category").alias("categories"),
        col("region").alias("regions"),
        fanout.alias("fanout"),
    )


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign labelled rows to the validation split (last 30 days) or the training split."""
    sales = RetailData(spark, folder).sales
    return filter_labelled(sales.melt()).withColumn("split", TimeSplit.of(sales).name())


def series_with_dimensions(data: RetailData) -> PackedPanel:
    """Return the series in the history and forecast horizon with their category and region."""
    grid = data.sales.followed_by(data.horizon)
    return grid.per_series(*(dimension.attach_first for dimension in data.dimensions))


def merged_panel(data: RetailData) -> DataFrame:
    """Join all available inputs into one long table covering historical and forecast days."""
    grid = series_with_dimensions(data)
    panel = grid.join(data.sales, *data.signals).melt()
    daily_cols = [table.value for table in (data.sales, *data.signals)]
    if data.has("weather_wide"):
        panel = with_weather(panel, data.weather, grid.days)
        daily_cols.append("weather")
    is_test = data.horizon.days.covers()
    return panel.filter(data.sales.days.covers() | is_test).select(
        *SERIES_DAY,
        is_test.alias("is_test"),
        *daily_cols,
        *(dimension.label for dimension in data.dimensions),
    )
