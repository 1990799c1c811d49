"""Accuracy metrics and error breakdowns for external forecast models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from panelcast.functions import metrics
from panelcast.functions.numeric import round_for_comparison
from panelcast.keys import SERIES
from panelcast.operators import error_analysis
from panelcast.operators.ordering import top_k
from panelcast.plans.evaluation.pairs import split_pairs, validation_pairs
from panelcast.sources.retail import RetailData

WORST_SERIES_PER_STORE = 5


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAE, RMSE, R2 and MAPE per model on the training and validation splits."""
    return error_analysis.accuracy(
        split_pairs(RetailData(spark, folder)), "model_name", "split"
    )


def overfit_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each model's validation error is far above or below its training error."""
    return error_analysis.overfit_verdict(
        split_pairs(RetailData(spark, folder)), "model_name"
    )


def error_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise validation error and actual sales by model and weekday."""
    return error_analysis.by_weekday(
        validation_pairs(RetailData(spark, folder)), "model_name"
    )


def error_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise validation error and actual sales by model and month."""
    return error_analysis.by_month(
        validation_pairs(RetailData(spark, folder)), "model_name"
    )


def worst_series_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five products with the highest validation MAE for each model and store."""
    errors = (
        validation_pairs(RetailData(spark, folder))
        .groupBy("model_name", *SERIES)
        .agg(metrics.pair_count(), metrics.mae(), avg("units_sold").alias("mean_units"))
    )
    sort_keys = [round_for_comparison("mae").desc(), col("product_id")]
    worst_series = top_k(
        errors, ["model_name", "store_id"], sort_keys, WORST_SERIES_PER_STORE
    )
    return worst_series.select("model_name", *SERIES, "rank", "n", "mae", "mean_units")
