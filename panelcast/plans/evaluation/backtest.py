"""Backtests of naive forecasts, used as baselines for trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    floor,
    lit,
    max_by,
    weekday,
    when,
)

from panelcast.functions import metrics
from panelcast.keys import SERIES
from panelcast.operators.panel import filter_labelled
from panelcast.operators.split import VALIDATION_DAYS, TimeSplit
from panelcast.sources.retail import RetailData

HOLDOUTS = 12
WEEKDAY_MEAN_DAYS = 28


def naive_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate three naive baselines on each of the last twelve 30-day holdouts.

    The history is split into 30-day periods, with the latest numbered 0 and earlier ones negative.
    Each forecast uses a window over the periods before its cutoff, so all twelve holdouts are
    forecast in one pass without duplicating the history for each cutoff.
    """
    sales = RetailData(spark, folder).sales
    last_date = lit(TimeSplit.of(sales).validation.last)
    age_days = datediff(last_date, "date")
    panel = filter_labelled(sales.melt()).withColumn(
        "period", -floor(age_days / VALIDATION_DAYS).cast("int")
    )

    series_window = Window.partitionBy(*SERIES).orderBy("period")
    weekday_window = Window.partitionBy(*SERIES, weekday("date")).orderBy("period")
    full_week_units = when(
        age_days % VALIDATION_DAYS < WEEKDAY_MEAN_DAYS, col("units_sold")
    )
    baselines = {
        "last_value": max_by("units_sold", "date").over(
            series_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        "mean_30": avg("units_sold").over(series_window.rangeBetween(-1, -1)),
        "weekday_mean": avg(full_week_units).over(weekday_window.rangeBetween(-1, -1)),
    }
    holdouts = panel.withColumns(baselines).filter(col("period") > -HOLDOUTS)
    forecasts = holdouts.unpivot(
        ["period", "units_sold"], list(baselines), "method", "prediction"
    )
    cutoff = date_add(last_date, (col("period") - 1) * VALIDATION_DAYS).alias("cutoff")
    return (
        forecasts.dropna(subset="prediction")
        .groupBy(cutoff, "method")
        .agg(metrics.pair_count(), metrics.mae(), metrics.rmse(), metrics.bias())
    )
