"""Effects of promotions, weather and prices on sales, plus assortment size estimates.

Sales are aggregated by series or store before dimensions are joined, so an id with several labels
fans out only the aggregated rows, never the daily rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    regr_slope,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from panelcast.functions.metrics import has_distinct_values
from panelcast.functions.numeric import array_mean, relative_change
from panelcast.keys import SERIES
from panelcast.operators.joins import join_shuffled
from panelcast.operators.lookback import History, with_series_features
from panelcast.operators.panel import filter_labelled
from panelcast.operators.quantiles import exact_medians
from panelcast.operators.weather import CONDITIONS, with_weather
from panelcast.runtime.scratch import stage
from panelcast.sources.retail import RetailData

MIN_PRICE_CHANGES_FOR_SLOPE = 3
# HyperLogLog sketches with 2^14 registers estimate distinct counts with a 0.8% standard error.
SKETCH_BITS = 14


def promotion_lift_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute promotion lift per category, using each series' non-promoted mean as the baseline."""
    data = RetailData(spark, folder)
    units = col("units_sold")
    promotion = col("promotion")
    series_stats = (
        filter_labelled(data.sales.pack().join(data.promotions).melt())
        .groupBy(SERIES)
        .agg(
            count_if(promotion == 1).alias("days"),
            F.sum(when(promotion == 1, units)).alias("units"),
            avg(when(promotion == 0, units)).alias("base"),
        )
    )
    category_totals = (
        data.products.under_each(series_stats.dropna())
        .groupBy("category")
        .agg(
            count("*").alias("n_series"),
            F.sum("days").alias("n_promoted_days"),
            F.sum("units").alias("promoted_units"),
            F.sum(col("base") * col("days")).alias("base_units"),
        )
    )
    lift = relative_change(col("promoted_units"), col("base_units"))
    return category_totals.withColumn("lift", lift)


def weather_impact_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales by region and weather condition, indexed against each series' mean."""
    data = RetailData(spark, folder)
    packed = data.sales.pack().per_series(
        lambda series: series.withColumn("usual", array_mean(col("units_sold")))
    )
    panel = with_weather(filter_labelled(packed.melt()), data.weather, packed.days)
    store_totals = (
        panel.filter(col("weather").isin(*CONDITIONS))
        .groupBy("store_id", "weather")
        .agg(
            count("*").alias("n"),
            F.sum("units_sold").alias("units"),
            F.sum("usual").alias("usual"),
        )
    )
    return (
        data.stores.under_each(store_totals)
        .groupBy("region", "weather")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("units") / F.sum("n")).alias("mean_units"),
            try_divide(F.sum("units"), F.sum("usual")).alias("sales_index"),
        )
    )


def price_elasticity_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each product's price elasticity from day-over-day changes across all its stores."""
    data = RetailData(spark, folder)
    panel = with_series_features(
        data.sales.pack().join(data.prices).melt(), _relative_price_changes
    )
    changes = stage(
        panel.select("product_id", "price_move", "sales_move").dropna(), "price-moves"
    )

    has_slope = (count("*") >= MIN_PRICE_CHANGES_FOR_SLOPE) & has_distinct_values(
        "price_move"
    )
    slopes = changes.groupBy("product_id").agg(
        count("*").alias("n_moves"),
        when(has_slope, regr_slope("sales_move", "price_move")).alias(
            "slope_elasticity"
        ),
    )
    elasticities = changes.withColumn(
        "elasticity", try_divide("sales_move", "price_move")
    )
    medians = exact_medians(
        elasticities, ["product_id"], "elasticity", "median_elasticity"
    )
    return join_shuffled(slopes, medians, ["product_id"]).select(
        "product_id", "n_moves", "median_elasticity", "slope_elasticity"
    )


def approx_assortment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct products and series with sales per region and month."""
    data = RetailData(spark, folder)
    month = trunc("date", "MM").alias("month_start")
    selling_days = (
        data.sales.melt().filter(col("units_sold") > 0).groupBy(*SERIES, month).count()
    )
    return (
        data.stores.under_each(selling_days)
        .groupBy("region", "month_start")
        .agg(
            F.sum("count").alias("n_selling_days"),
            _approx_distinct("product_id").alias("approx_products"),
            _approx_distinct(*SERIES).alias("approx_series"),
        )
    )


def _relative_price_changes(sales: History) -> dict[str, Column]:
    """Return day-over-day relative changes in price and sales.

    The price change is null unless both prices are positive, they differ, and the previous day's
    sales are positive.
    """
    prices = sales.of("price")
    price = prices.current()
    prev_price = prices.lag(1)
    is_valid_change = (
        (price > 0) & (prev_price > 0) & (price != prev_price) & (sales.lag(1) > 0)
    )
    return {
        "price_move": when(is_valid_change, relative_change(price, prev_price)),
        "sales_move": relative_change(sales.current(), sales.lag(1)),
    }


def _approx_distinct(*columns: str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), SKETCH_BITS))
