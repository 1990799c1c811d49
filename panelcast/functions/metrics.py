"""Forecast accuracy metrics, as aggregates over the `units_sold` and `prediction` columns."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

# Thresholds for the ratio of validation error to training error.
OVERFIT_RATIO = 1.2
UNDERFIT_RATIO = 0.8


def residual() -> Column:
    return col("units_sold") - col("prediction")


def has_distinct_values(value: Column | str) -> Column:
    """Check whether a group is non-constant. Variance can exceed 0 from rounding error alone."""
    return F.min(value) < F.max(value)


def pair_count() -> Column:
    return count("*").alias("n")


def mae() -> Column:
    return avg(F.abs(residual())).alias("mae")


def rmse() -> Column:
    return sqrt(_mean_squared_error()).alias("rmse")


def bias() -> Column:
    return avg(residual()).alias("bias")


def r2() -> Column:
    """Return the coefficient of determination, or null if the actuals have no variance."""
    score = 1 - try_divide(_mean_squared_error(), var_pop("units_sold"))
    return when(has_distinct_values("units_sold"), score).alias("r2")


def mape() -> Column:
    """Return MAPE as a fraction. Zero-sales days are included and can greatly inflate it."""
    denominator = greatest(F.abs("units_sold"), lit(sys.float_info.epsilon))
    return avg(F.abs(residual()) / denominator).alias("mape")


def classify_fit(error_ratio: Column) -> Column:
    """Classify a validation-to-training error ratio as overfit, underfit or good."""
    return (
        when(error_ratio > OVERFIT_RATIO, "overfit")
        .when(error_ratio < UNDERFIT_RATIO, "underfit")
        .when(error_ratio.isNotNull(), "good")
    )


def _mean_squared_error() -> Column:
    error = residual()
    return avg(error * error)
