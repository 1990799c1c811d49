"""Jobs that score the forecast horizon with a saved global linear model or per-series models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, weekday

from panelcast.functions.numeric import array_mean, clip_negative, relative_change
from panelcast.keys import SERIES, SERIES_DAY
from panelcast.models.linear import LeastSquares
from panelcast.models.per_series import PerSeriesRidge
from panelcast.models.saved import SavedModel
from panelcast.operators.joins import join_shuffled
from panelcast.operators.packed import PackedPanel
from panelcast.operators.panel import filter_labelled
from panelcast.operators.submission import to_submission
from panelcast.plans.features.baseline import (
    BASELINE_FEATURES,
    BaselineRows,
    with_baseline_features,
)
from panelcast.sources.outputs import JobOutput
from panelcast.sources.retail import RetailData


def saved_model_scoring(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Score the forecast horizon with the saved linear model, training one only if none exists.

    Scoring uses only the saved model and id encodings and never reads the sales history.
    """
    data = RetailData(spark, folder)
    output = JobOutput(spark, output_folder)
    saved_model = SavedModel(spark, output.path("model"))
    if not saved_model.exists():
        baseline = BaselineRows(data)
        saved_model.save(
            LeastSquares().fit(baseline.history(), BASELINE_FEATURES), baseline.codes
        )

    model, codes = saved_model.load()
    scored = model.predict(with_baseline_features(data.horizon.grid(), codes))
    forecasts = scored.select(
        *SERIES_DAY, clip_negative(col("prediction")).alias("units_sold")
    )
    return output.write_table(forecasts, "forecasts")


def per_series_model_forecast(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Forecast each series with its own ridge regression and write a submission.

    The features are weekday, trend, promotion, discount and price relative to the series'
    historical mean. Missing features are filled with 0. Series without sales data fall back to
    the model pooled over all series.
    """
    data = RetailData(spark, folder)
    output = JobOutput(spark, output_folder)
    mean_prices = data.prices.summarise(
        lambda prices: {"usual_price": array_mean(prices)}, data.sales.days
    )
    features = {
        f"weekday_{day}": (weekday("date") == day).cast("double") for day in range(7)
    } | {
        "years": data.sales.days.position() / 365,
        "promotion": col("promotion"),
        "discount": col("discount") / 100,
        "price": relative_change(col("price"), col("usual_price")),
    }

    def with_features(panel: PackedPanel) -> DataFrame:
        panel = panel.per_series(lambda df: join_shuffled(df, mean_prices, SERIES))
        daily_df = panel.join(data.prices, data.discounts, data.promotions).melt()
        return daily_df.withColumns(features).fillna(0, list(features))

    model = PerSeriesRidge(penalty=1.0).fit(
        filter_labelled(with_features(data.sales.pack())), list(features)
    )
    forecasts = model.predict(with_features(data.horizon.grid())).select(
        *SERIES_DAY, "n_labelled", clip_negative(col("prediction")).alias("units_sold")
    )
    stored = output.write_table(forecasts, "per_series_forecasts")
    output.write_csv(to_submission(stored, "units_sold"), "submission_per_series")
    return stored
