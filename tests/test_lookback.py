"""Check series features against brute force, and the two execution plans against each other."""

from __future__ import annotations

import math
import random
import statistics
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import pytest

from panelcast.operators import sales_features
from panelcast.operators.lookback import with_series_features
from tests.support import as_pandas, column

START = date(2023, 1, 1)


def series(spark, values, value_col="units_sold"):
    rows = [
        ("s", "p", START + timedelta(index), None if value is None else float(value))
        for index, value in enumerate(values)
    ]
    schema = f"store_id string, product_id string, date date, {value_col} double"
    return spark.createDataFrame(rows, schema)


def assert_rolling_stats_are_exact(spark, values, window_sizes):
    feature_group = partial(sales_features.rolling_stats, days=window_sizes)
    rows = as_pandas(with_series_features(series(spark, values), feature_group))
    aggregations = {
        "mean": statistics.mean,
        "min": min,
        "max": max,
        "median": statistics.median,
    }
    for index, row in rows.iterrows():
        for days in window_sizes:
            window = [
                value for value in values[: index + 1][-days:] if value is not None
            ]
            expected = {
                name: agg(window) if window else math.nan
                for name, agg in aggregations.items()
            }
            expected["std"] = statistics.stdev(window) if len(window) > 1 else math.nan
            actual = {name: row[f"rolling_{name}_{days}"] for name in expected}
            assert actual == pytest.approx(expected, rel=1e-9, abs=1e-7, nan_ok=True)


def test_rolling_stats_match_brute_force_across_window_sizes(spark):
    rng = random.Random(1)
    values = [
        rng.choice([None, -1, rng.uniform(0, 50), rng.uniform(0, 50)])
        for _ in range(150)
    ]
    values[40:75] = [None] * 35
    assert_rolling_stats_are_exact(spark, values, (1, 2, 10, 11, 23, 90))


def test_spike_outside_window_does_not_affect_rolling_stats(spark):
    values = [3.1, 4.7, 9e15] + [1e6 + 0.1] * 40 + [1e6 + 0.3] * 40
    assert_rolling_stats_are_exact(spark, values, (7, 30))


def test_supports_custom_target_and_series_keys(spark):
    panel = series(spark, [1, 2, 3], "visits").drop("product_id")
    lagged = with_series_features(
        panel, sales_features.lags, target="visits", series=["store_id"]
    )
    assert column(lagged, "lag_2") == [None, None, 1]


def test_sales_change_forward_fills_nulls(spark):
    sales = series(spark, [0, 2, None, 3, 0, 5])
    changes = with_series_features(sales, sales_features.sales_change)
    assert column(changes, "sales_change_pct") == [None, None, 0, 0.5, -1, None]


def test_slope_requires_three_days_and_no_nulls_in_window(spark):
    feature_group = partial(sales_features.trend_slopes, days=(4,))
    slopes = with_series_features(
        series(spark, [1, 3, 5, None, 4, 4, 4, 4]), feature_group
    )
    assert column(slopes, "trend_slope_4d") == [
        None,
        None,
        2,
        None,
        None,
        None,
        None,
        0,
    ]


def test_slope_is_exact_for_large_values(spark):
    feature_group = partial(sales_features.trend_slopes, days=(30,))
    values = [1e9 + 0.1] * 30 + [1e12 + 0.25 * day for day in range(30)]
    slopes = column(
        with_series_features(series(spark, values), feature_group), "trend_slope_30d"
    )
    assert slopes[2:30] == [0] * 28 and slopes[-1] == 0.25
