"""Cross-series features: group aggregates and target encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.keys import SERIES_DAY, STORE_DAY
from panelcast.operators import target_encoding as encodings
from panelcast.operators.dimensions import Dimension
from panelcast.operators.group_stats import with_group_stats
from panelcast.operators.joins import join_lookup
from panelcast.operators.packed import PackedPanel
from panelcast.operators.wide import WideTable
from panelcast.sources.retail import RetailData


def store_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales row with its store's daily totals and its share of them."""
    sales = RetailData(spark, folder).sales
    n_store_days = sales.distinct_count("store_id") * len(sales.days)
    return with_group_stats(sales.melt(), {"store_id": n_store_days})


def category_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales row with its category's chain-wide daily totals and its share of them."""
    data = RetailData(spark, folder)
    return _dimension_group_stats(data.sales, data.products)


def region_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales row with its region's daily total and mean sales."""
    data = RetailData(spark, folder)
    return _dimension_group_stats(data.sales, data.stores)


def target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running mean sales by product, store, product-weekday and product-month."""
    packed = RetailData(spark, folder).sales.pack()
    sales = packed.melt()
    product_encodings = encodings.product_encodings(sales)
    store_encodings = encodings.store_encodings(sales)
    return _encoded(packed, product_encodings, store_encodings).select(
        *SERIES_DAY,
        "units_sold",
        "product_mean_sales",
        "product_std_sales",
        "store_mean_sales",
        "dow_product_mean",
        "month_product_mean",
    )


def target_encoding_prior_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute target encodings for historical and forecast days from strictly earlier sales."""
    data = RetailData(spark, folder)
    grid = data.sales.followed_by(data.horizon)
    sales = grid.on_all_days().join(data.sales).melt()
    product_encodings = encodings.prior_product_encodings(sales)
    store_encodings = encodings.prior_store_encodings(sales)
    return _encoded(grid, product_encodings, store_encodings).select(
        *SERIES_DAY,
        "prior_product_mean",
        "prior_store_mean",
        "prior_dow_product_mean",
        "prior_month_product_mean",
    )


def _encoded(
    panel: PackedPanel, product_encodings: DataFrame, store_encodings: DataFrame
) -> DataFrame:
    counts = panel.distinct_counts("product_id", "store_id")
    df = panel.join_daily(product_encodings, "product_id", counts["product_id"]).melt()
    return join_lookup(
        df, store_encodings, STORE_DAY, rows=counts["store_id"] * len(panel.days)
    )


def _dimension_group_stats(sales: WideTable, dimension: Dimension) -> DataFrame:
    panel = sales.pack().per_series(dimension.attach_first).melt()
    return with_group_stats(
        panel, {dimension.label: dimension.label_count() * len(sales.days)}
    )
