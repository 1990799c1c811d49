"""NumPy reference implementations of the library's linear models."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd

LAGS = (1, 2, 3, 7, 14)


def fit(df: pd.DataFrame, features: list[str], penalty: float = 0.0):
    """Fit a ridge regression directly on the rows and return its intercept and coefficients."""
    x = df[features].to_numpy(float)
    y = df.units_sold.to_numpy()
    design = np.vstack([x - x.mean(axis=0), np.sqrt(penalty) * np.eye(len(features))])
    weights = np.linalg.lstsq(design, np.append(y - y.mean(), np.zeros(len(features))))[
        0
    ]
    return y.mean() - x.mean(axis=0) @ weights, weights


def predict(model, df: pd.DataFrame, features: list[str]) -> np.ndarray:
    return model[0] + df[features].to_numpy(float) @ model[1]


def fit_lag_model(lagged_df: pd.DataFrame):
    features = [f"lag_{days}" for days in LAGS]
    return fit(lagged_df.dropna(subset=[*features, "units_sold"]), features)


def forecast_recursively(
    model, sales: pd.DataFrame, start_date: date, days: int
) -> dict[date, float]:
    """Forecast one series from its labelled history, using earlier predictions as lag inputs."""
    units_by_date = dict(zip(sales.date, sales.units_sold))
    mean = sales.units_sold.mean() if units_by_date else 0
    forecast_dates = [start_date + timedelta(step) for step in range(days)]
    for day in forecast_dates:
        inputs = [units_by_date.get(day - timedelta(lag), mean) for lag in LAGS]
        units_by_date[day] = max(model[0] + model[1] @ inputs, 0)
    return {day: units_by_date[day] for day in forecast_dates}
