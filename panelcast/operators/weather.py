"""Weather features, keyed by store and date and shared by all products in a store."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lag, lit, when

from panelcast.days import DateRange
from panelcast.functions.numeric import flag
from panelcast.keys import STORE_DAY
from panelcast.operators.joins import join_lookup, join_shuffled
from panelcast.operators.wide import WideTable

# The conditions that weather stations report, and those that reduce or increase store traffic.
CONDITIONS = ("Cloudy", "Rainy", "Snowy", "Sunny")
BAD_CONDITIONS = ("Rainy", "Snowy")
GOOD_CONDITIONS = ("Sunny",)


def observed_conditions(weather: WideTable, sales: WideTable) -> list[str]:
    """Return distinct non-empty conditions for the stores and dates in `sales`, in byte order."""
    stores_df = sales.frame.select("store_id").distinct()
    reported_df = join_shuffled(
        weather.melt(sales.days), stores_df, ["store_id"], "left_semi"
    )
    conditions_df = (
        reported_df.filter(col("weather") != "").select("weather").distinct()
    )
    return sorted(row.weather for row in conditions_df.collect())


def indicator_names(conditions: Sequence[str]) -> dict[str, str]:
    """Map each condition to a column name, adding a numeric suffix to resolve collisions."""
    names = {}
    used_names = {"weather", "weather_change", "weather_run_days", "weather_x_dow"}
    for condition in sorted(
        conditions, key=lambda condition: condition not in CONDITIONS
    ):
        name = base = re.sub("[^a-z0-9]+", "_", f"weather {condition.lower()}")[
            :48
        ].rstrip("_")
        suffix = 1
        while name in used_names:
            suffix += 1
            name = f"{base}_{suffix}"
        names[condition] = name
        used_names.add(name)
    return {condition: names[condition] for condition in conditions}


def weather_flags(
    weather: Column, conditions: Sequence[str] = CONDITIONS
) -> dict[str, Column]:
    """One-hot encode the conditions and add flags for good and bad weather.

    By default the conditions are fixed rather than inferred from the data, so a station's error
    message cannot add a column, and the feature schema is the same in training and scoring.
    """
    indicators = {
        name: flag(weather == text)
        for text, name in indicator_names(conditions).items()
    }
    return indicators | {
        "bad_weather": flag(weather.isin(*BAD_CONDITIONS)),
        "good_weather": flag(weather.isin(*GOOD_CONDITIONS)),
    }


def with_weather(panel: DataFrame, weather: WideTable, days: DateRange) -> DataFrame:
    """Add the store's `weather` to rows dated within `days`."""
    return _join_store_days(panel, weather.melt(days), weather, days)


def with_weather_spells(
    panel: DataFrame, weather: WideTable, days: DateRange
) -> DataFrame:
    """Add the store's `weather` and its runs of unchanged weather, from the start of `days`.

    Null weather always starts a new run. `days_same_weather` is the run's sequence number, and
    `weather_run_days` is the length of the current run.
    """
    window = Window.partitionBy("store_id").orderBy("date")
    is_unchanged = col("weather") == lag("weather").over(window)
    run_start = F.max(when(col("weather_change") == 1, col("date"))).over(window)
    changes_df = weather.melt(days).withColumn("weather_change", 1 - flag(is_unchanged))
    runs_df = changes_df.withColumns(
        {
            "days_same_weather": F.sum("weather_change").over(window).cast("int"),
            "weather_run_days": datediff("date", run_start) + 1,
        }
    )
    # A store without a weather station has null weather, so every day starts a new run.
    return _join_store_days(panel, runs_df, weather, days).withColumns(
        {
            "weather_change": coalesce("weather_change", lit(1)),
            "days_same_weather": coalesce("days_same_weather", days.position() + 1),
            "weather_run_days": coalesce("weather_run_days", lit(1)),
        }
    )


def _join_store_days(
    panel: DataFrame, lookup_df: DataFrame, weather: WideTable, days: DateRange
) -> DataFrame:
    return join_lookup(
        panel, lookup_df, STORE_DAY, rows=weather.frame.count() * len(days)
    )
