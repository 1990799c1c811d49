"""Operators for the external forecast log: `model_name`, series keys, `date` and `prediction`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from panelcast.days import DateRange
from panelcast.functions.numeric import is_finite
from panelcast.keys import SERIES, SERIES_DAY
from panelcast.operators.joins import join_shuffled
from panelcast.operators.panel import filter_labelled
from panelcast.operators.partitioning import is_small_table, spread
from panelcast.operators.wide import WideTable


def finite_predictions(log_df: DataFrame, days: DateRange) -> DataFrame:
    """Return finite predictions for `days`, keeping duplicates. Both filters are pushed down."""
    return log_df.filter(days.covers() & is_finite(col("prediction")))


def distinct_predictions(log_df: DataFrame, days: DateRange) -> DataFrame:
    """Return `finite_predictions` with duplicate rows removed."""
    finite_df = finite_predictions(log_df, days)
    return (
        spread(finite_df, SERIES) if is_small_table(log_df) else finite_df
    ).distinct()


def join_with_actuals(
    log_df: DataFrame, sales: WideTable, days: DateRange
) -> DataFrame:
    """Join predictions for `days` to actual `units_sold`, dropping those without an actual.

    Sales stay packed: predictions join on the series keys, then look up their day by array index.
    """
    actuals = sales.pack(days).frame
    joined_df = join_shuffled(
        distinct_predictions(log_df, days), actuals, SERIES, "inner"
    )
    actual = get("units_sold", days.position()).alias("units_sold")
    return filter_labelled(
        joined_df.select("model_name", *SERIES_DAY, actual, "prediction")
    )


def model_names(log_df: DataFrame) -> DataFrame:
    return log_df.select("model_name").distinct()
