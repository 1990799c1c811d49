"""Predictions from external models joined with actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.days import DateRange
from panelcast.operators.forecast_log import join_with_actuals
from panelcast.operators.split import TimeSplit
from panelcast.sources.retail import RetailData


def validation_pairs(data: RetailData) -> DataFrame:
    """Join predictions with actuals, reading only the 30 sales columns of the validation period."""
    return join_with_actuals(
        data.forecast_log, data.sales, TimeSplit.of(data.sales).validation
    )


def split_pairs(data: RetailData) -> DataFrame:
    """Return all prediction-actual pairs with a `split` column.

    Sales before the earliest date in the forecast log are not read.
    """
    split = TimeSplit.of(data.sales)
    first_log_date = (
        data.forecast_log.agg(F.min("date")).first()[0] or split.validation.last
    )
    start_date = min(max(first_log_date, data.sales.days.first), split.validation.last)
    pairs = join_with_actuals(
        data.forecast_log, data.sales, DateRange(start_date, split.validation.last)
    )
    return pairs.withColumn("split", split.name())
