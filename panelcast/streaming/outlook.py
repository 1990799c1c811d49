"""Forecasts updated incrementally from the report stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_add,
    date_sub,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
)

from panelcast.keys import SERIES, SERIES_DAY
from panelcast.models import autoregression
from panelcast.models.linear import LinearModel
from panelcast.models.saved import SavedModel
from panelcast.operators.joins import join_lookup, join_shuffled
from panelcast.operators.panel import filter_labelled
from panelcast.operators.wide import WideTable
from panelcast.runtime.scratch import Stage
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.outputs import JobOutput
from panelcast.sources.retail import RetailData
from panelcast.streaming.feed import stream_winning_reports

OUTLOOK_DAYS = 7
OUTLOOK_SCHEMA = (
    "store_id string, product_id string, date date, as_of date, units_sold double"
)


def stream_week_ahead_forecast(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Maintain a forecast of the week after the latest known sales for each reported series.

    The lag model is fitted once on historical sales and then loaded from storage. Each micro-batch
    refreshes forecasts only for its own series, and deletes their stale ones in the same commit.
    """
    data = RetailData(spark, folder)
    output = JobOutput(spark, output_folder)
    saved_model = SavedModel(spark, output.path("lag_model"))
    if not saved_model.exists():
        saved_model.save(autoregression.fit(data.sales))
    model, _ = saved_model.load()
    forecasts = output.keyed_table("week_ahead", OUTLOOK_SCHEMA, SERIES_DAY)

    def update_forecasts(
        latest_reports: KeyedTable, keys_df: DataFrame, stage: Stage
    ) -> None:
        series_df = stage(keys_df.select(SERIES).distinct(), "series")
        wide_df = join_lookup(data.sales.frame, series_df, SERIES, "left_semi")
        history_df = filter_labelled(WideTable(wide_df, SERIES, "units_sold").melt())
        reported_df = latest_reports.matching(series_df).select(history_df.columns)
        actuals_df = reported_df.union(
            join_shuffled(history_df, reported_df, SERIES_DAY, "left_anti")
        )
        refreshed_df = stage(_forecast_next_week(actuals_df, model), "forecasts")
        stale_df = join_shuffled(
            forecasts.matching(series_df), refreshed_df, SERIES_DAY, "left_anti"
        )
        forecasts.upsert(refreshed_df, deleted=stale_df)

    stream_winning_reports(data, output, "week_ahead", update_forecasts)
    return forecasts.read()


def _forecast_next_week(actuals_df: DataFrame, model: LinearModel) -> DataFrame:
    series_df = actuals_df.groupBy(SERIES).agg(
        F.max("date").alias("as_of"),
        avg("units_sold").alias("mean"),
        map_from_entries(collect_list(struct("date", "units_sold"))).alias("sales"),
    )
    lag_dates = sequence(date_sub("as_of", autoregression.MAX_LAG_DAYS - 1), "as_of")
    series_df = series_df.withColumn(
        "recent", transform(lag_dates, lambda day: col("sales")[day])
    )
    weights = lit(autoregression.get_weights(model))
    predictions = autoregression.forecast(
        weights, col("recent"), col("mean"), OUTLOOK_DAYS
    )
    daily_df = series_df.select(
        *SERIES, "as_of", posexplode(predictions).alias("ahead", "units_sold")
    )
    return daily_df.withColumn("date", date_add("as_of", col("ahead") + 1))
