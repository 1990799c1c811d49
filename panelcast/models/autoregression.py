"""Linear autoregressive model that forecasts sales recursively from lags of up to two weeks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    element_at,
    get,
    greatest,
    lit,
    sequence,
)

from panelcast.models.linear import LeastSquares, LinearModel
from panelcast.operators.lookback import with_series_features
from panelcast.operators.sales_features import lags
from panelcast.operators.wide import WideTable

LAGS = (1, 2, 3, 7, 14)
MAX_LAG_DAYS = max(LAGS)
FEATURES = [f"lag_{days}" for days in LAGS]


def build_training_examples(sales: WideTable) -> DataFrame:
    return with_series_features(sales.melt(), partial(lags, days=LAGS))


def fit(sales: WideTable) -> LinearModel:
    """Fit one global model across all series, using labelled rows with no missing lags."""
    return LeastSquares().fit(build_training_examples(sales), FEATURES)


def get_weights(model: LinearModel) -> list[float]:
    return [model.intercept, *(model.coefficients[name] for name in FEATURES)]


def forecast(weights: Column, recent_sales: Column, mean: Column, days: int) -> Column:
    """Return an array of forecasts for the next `days` days, clipped below at 0.

    `weights` is an array in `get_weights` order. `recent_sales` holds the last `MAX_LAG_DAYS` days
    of sales. Missing values are imputed with `mean`, or with 0 if `mean` is null.
    """

    def append_forecast(history: Column, _: Column) -> Column:
        terms = (
            weights[index] * element_at(history, -lag)
            for index, lag in enumerate(LAGS, 1)
        )
        return array_append(history, greatest(sum(terms, weights[0]), lit(0.0)))

    fallback = coalesce(mean, lit(0.0))
    initial = array(
        *(coalesce(get(recent_sales, i), fallback) for i in range(MAX_LAG_DAYS))
    )
    history = aggregate(sequence(lit(1), lit(days)), initial, append_forecast)
    return F.slice(history, MAX_LAG_DAYS + 1, days)
