"""Distributions of residuals, predictions and sales for diagnostic plots."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev_pop,
    xxhash64,
)

from panelcast.days import DateRange
from panelcast.functions import metrics
from panelcast.keys import SERIES, SERIES_DAY
from panelcast.operators import error_analysis
from panelcast.operators.forecast_log import distinct_predictions, model_names
from panelcast.operators.histogram import histogram
from panelcast.operators.joins import join_shuffled
from panelcast.operators.ordering import top_k
from panelcast.operators.quantiles import exact_medians, exact_percentiles
from panelcast.operators.submission import submitted_units
from panelcast.plans.evaluation.pairs import validation_pairs
from panelcast.runtime.scratch import stage
from panelcast.sources.retail import RetailData

BAND_PERCENTS = (5, 25, 50, 75, 95)
# Accuracy for percentile_approx: the relative rank error is at most 1 / BAND_ACCURACY.
BAND_ACCURACY = 1_000
SAMPLE_SIZE = 1_000


def residual_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bias, spread, skewness and kurtosis of each model's validation residuals."""
    pairs = validation_pairs(RetailData(spark, folder))
    return error_analysis.residual_moments(pairs, "model_name")


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of each model's validation residuals with 50 equal-width bins."""
    return histogram(_residuals(spark, folder), "model_name", "residual")


def residual_qq_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's exact residual percentiles with normal quantiles for a Q-Q plot."""
    residuals = stage(
        _residuals(spark, folder).select("model_name", "residual"), "residuals"
    )
    percents = range(1, 100)
    observed = exact_percentiles(residuals, ["model_name"], "residual", percents)
    normal_params = residuals.groupBy("model_name").agg(
        avg("residual").alias("mean"), stddev_pop("residual").alias("std")
    )
    normal_quantiles = lit([NormalDist().inv_cdf(pct / 100) for pct in percents])
    z_score = element_at(normal_quantiles, col("pct"))
    return join_shuffled(observed, normal_params, ["model_name"]).select(
        "model_name",
        "pct",
        col("quantile").alias("residual_quantile"),
        z_score.alias("normal_quantile"),
        (col("mean") + z_score * col("std")).alias("expected_residual"),
    )


def approx_residual_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate residual quantiles per model and store, for use as forecast error bands."""
    probabilities = [pct / 100 for pct in BAND_PERCENTS]
    bands = (
        _residuals(spark, folder)
        .groupBy("model_name", "store_id")
        .agg(
            metrics.pair_count(),
            percentile_approx("residual", probabilities, BAND_ACCURACY).alias("band"),
        )
    )
    exploded_bands = explode(map_from_arrays(lit(list(BAND_PERCENTS)), "band"))
    return bands.select("*", exploded_bands.alias("pct", "approx_residual")).select(
        "model_name", "store_id", "pct", "n", "approx_residual"
    )


def validation_scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a uniform sample of 1,000 validation points per model.

    Rows with the smallest key hashes are selected, so the sample does not depend on row order.
    """
    hash_order = [xxhash64("model_name", *SERIES_DAY), *map(col, SERIES_DAY)]
    return top_k(
        _residuals(spark, folder), ["model_name"], hash_order, SAMPLE_SIZE
    ).drop("rank")


def sales_forecast_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Bin historical sales and each model's future predictions into 50 equal-width bins each."""
    data = RetailData(spark, folder)
    future_days = DateRange(data.sales.days.last + timedelta(1), date.max)
    actual = data.sales.melt().select(lit("actual").alias("source"), "units_sold")
    predicted = distinct_predictions(data.forecast_log, future_days).select(
        concat(lit("forecast_"), "model_name"), "prediction"
    )
    return histogram(actual.union(predicted), "source", "units_sold")


def forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each model's submission: coverage, negative predictions, mean, median and range."""
    data = RetailData(spark, folder)
    horizon_grid = data.horizon.grid()
    predictions = distinct_predictions(data.forecast_log, horizon_grid.days)
    submitted = join_shuffled(
        predictions, horizon_grid.frame, SERIES, "left_semi"
    ).select(
        "model_name",
        (col("prediction") < 0).alias("is_negative"),
        submitted_units(col("prediction")).alias("units"),
    )
    submitted = stage(submitted, "submitted-units")
    model_stats = submitted.groupBy("model_name").agg(
        count("*").alias("n"),
        count_if("is_negative").alias("n_negative"),
        avg("units").alias("mean_units"),
        F.min("units").alias("min_units"),
        F.max("units").alias("max_units"),
    )
    summary = model_names(data.forecast_log)
    for stats in (
        model_stats,
        exact_medians(submitted, ["model_name"], "units", "median_units"),
    ):
        summary = join_shuffled(summary, stats, ["model_name"])
    n_missing = horizon_grid.frame.count() * len(horizon_grid.days) - col("n")
    return summary.fillna(0, ["n", "n_negative"]).select(
        "model_name",
        "n",
        n_missing.alias("n_missing"),
        "n_negative",
        "mean_units",
        "median_units",
        "min_units",
        "max_units",
    )


def _residuals(spark: SparkSession, folder: str) -> DataFrame:
    return validation_pairs(RetailData(spark, folder)).withColumn(
        "residual", metrics.residual()
    )
