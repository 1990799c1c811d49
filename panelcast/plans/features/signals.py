"""Features from covariates known in advance: calendar, prices, promotions and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.functions import dates
from panelcast.keys import SERIES_DAY
from panelcast.operators import signal_features as groups
from panelcast.operators.interactions import with_interactions
from panelcast.operators.lookback import with_series_features
from panelcast.operators.sales_features import sales_change
from panelcast.operators.weather import weather_flags, with_weather, with_weather_spells
from panelcast.sources.retail import RetailData


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build date part, period boundary, season and holiday week features.

    Covers all historical and forecast days.
    """
    date = col("date")
    features = dates.date_parts(date) | dates.calendar_periods(date)
    return _all_days(spark, folder).withColumns(features)


def calendar_cycles_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Build cyclical month, weekday and day-of-year encodings and exact Thanksgiving features."""
    date = col("date")
    features = dates.calendar_cycles(date) | dates.thanksgiving_days(date)
    return _all_days(spark, folder).withColumns(features)


def price_change_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price changes relative to the previous day, the previous week and rolling means."""
    return with_series_features(
        RetailData(spark, folder).prices.melt(), groups.price_changes
    )


def price_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each price's percentile rank within its series' trailing 30-day window."""
    return with_series_features(
        RetailData(spark, folder).prices.melt(), groups.price_percentile
    )


def competitor_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each day's shelf price with the competitor's price."""
    data = RetailData(spark, folder)
    panel = data.prices.pack().join(data.competitor_prices).melt()
    return with_series_features(panel, groups.competitor_gap)


def discount_features(spark: SparkSession, folder: str) -> DataFrame:
    """Flag discounted days and aggregate discounts per series over the trailing week and month."""
    discounts = RetailData(spark, folder).discounts.melt()
    return with_series_features(discounts, groups.discount_activity)


def promotion_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' recent promotion activity and count of recent non-promoted days."""
    promotions = RetailData(spark, folder).promotions.melt()
    return with_series_features(promotions, groups.promotion_activity)


def elasticity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute day-over-day relative changes in price and sales, plus lagged prices."""
    data = RetailData(spark, folder)
    panel = data.sales.pack().join(data.prices).melt()
    return with_series_features(panel, groups.price_dynamics, sales_change).select(
        *panel.columns,
        "price_change_pct",
        "sales_change_pct",
        "price_lag_1",
        "price_lag_3",
    )


def weather_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the store's weather on each sales day as indicators and good/bad weather flags."""
    data = RetailData(spark, folder)
    panel = with_weather(data.sales.grid().melt(), data.weather, data.sales.days)
    return panel.select(*SERIES_DAY, "weather").withColumns(
        weather_flags(col("weather"))
    )


def weather_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Flag changes in the store's weather and compute the current run length for each sales day."""
    data = RetailData(spark, folder)
    panel = with_weather_spells(data.sales.grid().melt(), data.weather, data.sales.days)
    return panel.select(
        *SERIES_DAY,
        "weather",
        "weather_change",
        "days_same_weather",
        "weather_run_days",
    )


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build price-promotion, weekend-category, weather-weekday and season-product interactions."""
    data = RetailData(spark, folder)
    packed = data.sales.grid().per_series(data.products.attach_first)
    panel = packed.join(data.prices, data.promotions).melt()
    return with_interactions(with_weather(panel, data.weather, packed.days)).select(
        *SERIES_DAY,
        "price_x_promotion",
        "weekend_x_category",
        "weather_x_dow",
        "season_x_product",
    )


def _all_days(spark: SparkSession, folder: str) -> DataFrame:
    data = RetailData(spark, folder)
    return data.sales.grid().melt().union(data.horizon.grid().melt())
