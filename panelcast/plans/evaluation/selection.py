"""Selection and ensembling of external models based on validation error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from panelcast.functions import metrics
from panelcast.functions.numeric import round_for_comparison, clip_negative
from panelcast.keys import SERIES, SERIES_DAY
from panelcast.operators import ensembles
from panelcast.operators.forecast_log import distinct_predictions
from panelcast.operators.joins import join_lookup, join_shuffled
from panelcast.operators.ordering import with_overall_rank
from panelcast.plans.evaluation.pairs import validation_pairs
from panelcast.runtime.scratch import stage
from panelcast.sources.retail import RetailData


def model_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank models by ascending validation MAE and assign ensemble weights to the top three."""
    scores = stage(
        ensembles.model_scores(validation_pairs(RetailData(spark, folder))), "scores"
    )
    weight = coalesce(
        ensembles.weight_of_model(ensembles.member_weights(scores)), lit(0.0)
    )
    return with_overall_rank(scores, "mae", "model_name").withColumn("weight", weight)


def ensemble_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the simple and weighted means of the top three models for each forecast day."""
    data = RetailData(spark, folder)
    weights = ensembles.member_weights(ensembles.model_scores(validation_pairs(data)))
    predictions = distinct_predictions(data.forecast_log, data.horizon.days)
    blends = ensembles.blend(predictions, weights, SERIES_DAY)
    return join_shuffled(data.horizon.grid().melt(), blends, SERIES_DAY).fillna(
        0, "n_models"
    )


def ensemble_final_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank both ensembles alongside the individual models to show whether blending helps."""
    pairs = validation_pairs(RetailData(spark, folder))
    base_scores = stage(ensembles.model_scores(pairs), "scores")
    blends = ensembles.ensemble_predictions(
        pairs, ensembles.member_weights(base_scores)
    )
    scores = base_scores.withColumn("is_ensemble", lit(False)).unionByName(
        ensembles.model_scores(blends).withColumn("is_ensemble", lit(True))
    )
    scores = scores.select("model_name", "is_ensemble", "n", "mae", "r2")
    return with_overall_rank(
        scores, round_for_comparison("mae"), "model_name", "is_ensemble"
    )


def series_champion_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series and day using the model with the lowest validation MAE on that series.

    Only models with a prediction for that day are considered. Ties, and series without validation
    results, fall back to the model with the lowest overall MAE.
    """
    data = RetailData(spark, folder)
    series_errors = (
        validation_pairs(data)
        .groupBy(*SERIES, "model_name")
        .agg(F.sum(F.abs(metrics.residual())).alias("error"), metrics.pair_count())
    )
    series_errors = stage(series_errors, "series-records")
    series_mae = series_errors.select(
        *SERIES,
        "model_name",
        round_for_comparison(col("error") / col("n")).alias("series_mae"),
    )
    overall_mae = series_errors.groupBy("model_name").agg(
        round_for_comparison(F.sum("error") / F.sum("n")).alias("overall_mae")
    )

    candidates = distinct_predictions(data.forecast_log, data.horizon.days)
    candidates = join_shuffled(candidates, series_mae, [*SERIES, "model_name"])
    candidates = join_lookup(
        candidates, stage(overall_mae, "model-records"), ["model_name"]
    ).fillna(math.inf)
    best = F.min(struct("series_mae", "overall_mae", "model_name", "prediction")).alias(
        "best"
    )
    champions = candidates.groupBy(SERIES_DAY).agg(best)
    return join_shuffled(data.horizon.grid().melt(), champions, SERIES_DAY).select(
        *SERIES_DAY,
        "best.model_name",
        clip_negative(col("best.prediction")).alias("units_sold"),
    )
