"""Streaming monitors for sales outliers, forecast errors and feed data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    stddev_samp,
    unix_date,
    when,
)

from panelcast.days import DateRange, is_in_days
from panelcast.functions import metrics
from panelcast.functions.numeric import smoothed_ratio, is_finite
from panelcast.keys import SERIES, SERIES_DAY
from panelcast.operators import reports
from panelcast.operators.joins import join_lookup, join_shuffled
from panelcast.operators.panel import count_rows_per_day
from panelcast.operators.sales_features import OUTLIER_DAYS, is_unusually_high
from panelcast.runtime.scratch import Stage
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.outputs import JobOutput
from panelcast.sources.retail import RetailData
from panelcast.streaming.feed import consume_feed, stream_winning_reports

ALERT_SCHEMA = (
    "store_id string, product_id string, date date, units_sold double, sales_zscore_30d double, "
    "n_days int, direction string"
)
RESIDUAL_SCHEMA = (
    "model_name string, store_id string, product_id string, date date, units_sold double, "
    "prediction double"
)
DAILY_ERROR_SCHEMA = (
    "model_name string, date date, n bigint, mae double, rmse double, bias double"
)
ARRIVAL_SCHEMA = "report_id bigint, store_id string, report_day date, delay_days int"
QUALITY_SCHEMA = (
    "store_id string, report_day date, n_reports bigint, n_invalid bigint, n_late bigint, "
    "max_delay_days int"
)

# A report is due the day after its sale date.
DUE_AFTER_DAYS = 1


def stream_outlier_alerts(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Maintain high and low sales outlier alerts, deleting any that later reports invalidate."""
    data = RetailData(spark, folder)
    output = JobOutput(spark, output_folder)
    alerts = output.keyed_table("outlier_alerts", ALERT_SCHEMA, SERIES_DAY)

    def update_alerts(
        latest_reports: KeyedTable, keys_df: DataFrame, stage: Stage
    ) -> None:
        scores_df = stage(
            _rescore_affected_rows(latest_reports, keys_df), "outlier-scores"
        )
        is_alert = col("direction").isNotNull()
        stale_df = alerts.matching(scores_df.filter(~is_alert).select(SERIES_DAY))
        alerts.upsert(scores_df.filter(is_alert), deleted=stale_df)

    stream_winning_reports(data, output, "outlier_alerts", update_alerts)
    return alerts.read()


def stream_forecast_error(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Maintain daily error metrics per model as sales reports and corrections arrive.

    Only the batch's series-day keys are joined to the forecast log. Metrics for the affected dates
    are then recomputed from the stored prediction/actual pairs, so corrections do not accumulate
    floating-point error.
    """
    data = RetailData(spark, folder)
    output = JobOutput(spark, output_folder)
    pairs = output.keyed_table(
        "forecast_pairs", RESIDUAL_SCHEMA, ["model_name", *SERIES_DAY]
    )
    errors = output.keyed_table(
        "forecast_errors", DAILY_ERROR_SCHEMA, ["model_name", "date"]
    )

    def update_errors(latest_reports: KeyedTable, keys_df: DataFrame, _: Stage) -> None:
        day_counts = count_rows_per_day(keys_df)
        log_df = data.forecast_log.filter(
            is_in_days("date", day_counts) & is_finite(col("prediction"))
        )
        forecasts_df = join_lookup(
            log_df, keys_df, SERIES_DAY, "left_semi", rows=sum(day_counts.values())
        )
        actuals_df = latest_reports.matching(keys_df)
        pairs.upsert(
            join_shuffled(forecasts_df.distinct(), actuals_df, SERIES_DAY, "inner")
        )
        agg_exprs = metrics.pair_count(), metrics.mae(), metrics.rmse(), metrics.bias()
        errors.upsert(
            pairs.read(day_counts).groupBy("model_name", "date").agg(*agg_exprs)
        )

    stream_winning_reports(data, output, "forecast_errors", update_errors)
    return errors.read()


def stream_feed_quality(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Maintain total, invalid and late report counts per store and reporting day."""
    data = RetailData(spark, folder)
    output = JobOutput(spark, output_folder)
    key = ["store_id", "report_day"]
    arrivals = output.keyed_table(
        "arrivals", ARRIVAL_SCHEMA, ["report_id"], day="report_day"
    )
    quality = output.keyed_table("feed_quality", QUALITY_SCHEMA, key, day="report_day")

    def update_counts(batch_df: DataFrame, stage: Stage) -> None:
        day = reports.report_day()
        delay = when(reports.problem().isNull(), datediff(day, "sale_date"))
        arrivals_df = batch_df.dropna(subset="store_id").select(
            "report_id", "store_id", day.alias("report_day"), delay.alias("delay_days")
        )
        arrivals_df = stage(arrivals_df.distinct(), "arrived")
        arrivals.upsert(arrivals_df)
        counts_df = (
            arrivals.matching(arrivals_df.select(key))
            .groupBy(key)
            .agg(
                count("*").alias("n_reports"),
                count_if(col("delay_days").isNull()).alias("n_invalid"),
                count_if(col("delay_days") > DUE_AFTER_DAYS).alias("n_late"),
                F.max("delay_days").alias("max_delay_days"),
            )
        )
        quality.upsert(counts_df)

    consume_feed(data, output, "feed_quality", update_counts)
    return quality.read()


def _rescore_affected_rows(latest_reports: KeyedTable, keys_df: DataFrame) -> DataFrame:
    """Recompute the z-score and outlier direction of rows whose window contains a batch key."""
    day_counts = count_rows_per_day(keys_df)
    key_count = sum(day_counts.values())
    df = latest_reports.read(
        {
            day
            for batch_day in day_counts
            for day in DateRange.around(batch_day, OUTLIER_DAYS - 1)
        }
    )
    df = join_lookup(
        df, keys_df.select(SERIES).distinct(), SERIES, "left_semi", rows=key_count
    )
    df = join_lookup(
        df, keys_df.withColumn("touched", lit(True)), SERIES_DAY, rows=key_count
    )

    series_window = Window.partitionBy(*SERIES).orderBy(unix_date("date"))
    rolling_window = series_window.rangeBetween(1 - OUTLIER_DAYS, 0)
    units = col("units_sold")
    scored_df = df.withColumns(
        {
            "sales_zscore_30d": smoothed_ratio(
                units - avg(units).over(rolling_window),
                stddev_samp(units).over(rolling_window),
            ),
            "n_days": count("*").over(rolling_window).cast("int"),
            "touched": bool_or("touched").over(rolling_window),
        }
    )
    zscore = col("sales_zscore_30d")
    direction = when(is_unusually_high(zscore), "high").when(
        is_unusually_high(-zscore), "low"
    )
    return scored_df.filter("touched").withColumn("direction", direction)
