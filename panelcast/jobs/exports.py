"""Jobs that export predictions from external forecasting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, expr, get, lit, transform

from panelcast.keys import SERIES
from panelcast.operators.forecast_log import finite_predictions, model_names
from panelcast.operators.joins import join_shuffled
from panelcast.operators.packed import PackedPanel
from panelcast.operators.submission import output_names, submission_id, submitted_units
from panelcast.operators.wide import parquet_header
from panelcast.runtime.scratch import stage
from panelcast.runtime.session import map_concurrently
from panelcast.sources.outputs import JobOutput
from panelcast.sources.retail import RetailData

SHEET_KEY = ["model_name", *SERIES]


def submission_export(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write one submission per model with every required id, leaving missing predictions null."""
    output = JobOutput(spark, output_folder)
    models, sheets = _build_forecast_sheets(RetailData(spark, folder))
    submissions = sheets.melt().select("model_name", submission_id(), "units_sold")
    _write_per_model(output, submissions, output_names("submission", models))
    n_missing = count_if(col("units_sold").isNull()).alias("n_missing")
    output.report(
        "missing_predictions", submissions.groupBy("model_name").agg(n_missing)
    )
    return submissions


def forecast_wide_export(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write each model's forecasts in wide format, with one column per day."""
    output = JobOutput(spark, output_folder)
    models, sheets = _build_forecast_sheets(RetailData(spark, folder))
    day_columns = (get("units_sold", index) for index in range(len(sheets.days)))
    wide_df = sheets.frame.select(*SHEET_KEY, *day_columns)
    export_df = wide_df.toDF(*SHEET_KEY, *(day.isoformat() for day in sheets.days))
    _write_per_model(output, export_df, output_names("forecast", models))
    return wide_df.toDF(*SHEET_KEY, *map(parquet_header, sheets.days))


def _build_forecast_sheets(data: RetailData) -> tuple[list[str], PackedPanel]:
    """Return the model names and a panel of submitted units per model and required series.

    Pivoting by date also deduplicates rows, so the forecast log is shuffled only once.
    """
    days = data.horizon.days
    models = [row.model_name for row in model_names(data.forecast_log).collect()]
    pivot_exprs = ", ".join(
        f"max(prediction) FILTER (WHERE date = DATE '{day}')" for day in days
    )
    predictions = (
        finite_predictions(data.forecast_log, days)
        .groupBy(SHEET_KEY)
        .agg(
            transform(expr(f"array({pivot_exprs})"), submitted_units).alias(
                "units_sold"
            )
        )
    )
    model_column = explode(lit(models).cast("array<string>"))
    required_keys = data.horizon.grid().frame.withColumn("model_name", model_column)
    sheets = join_shuffled(required_keys, predictions, SHEET_KEY)
    staged = stage(sheets.sortWithinPartitions("model_name"), "forecast-sheets")
    return models, PackedPanel(staged, SHEET_KEY, days, ("units_sold",))


def _write_per_model(output: JobOutput, df: DataFrame, names: dict[str, str]) -> None:
    def write_model_csv(model: str) -> None:
        output.write_csv(
            df.filter(col("model_name") == model).drop("model_name"), names[model]
        )

    map_concurrently(output.spark, write_model_csv, names)
