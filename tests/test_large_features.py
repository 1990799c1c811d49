"""Compare the feature implementations for large panels with Spark window functions."""

from __future__ import annotations

import pytest

from panelcast.operators import day_tables, sales_features
from panelcast.operators.lookback import with_series_features
from tests.support import assert_same_rows
from tests.test_lookback import series


def test_series_history_is_preserved_across_batch_boundaries(spark):
    panel = spark.range(3 * day_tables.BATCH_ROWS, numPartitions=1).selectExpr(
        "id div 700 AS store_id",
        "0 AS product_id",
        "date_add(DATE '2023-01-01', int(id % 700)) AS date",
        "double(id) AS units_sold",
    )
    lagged = with_series_features(panel, sales_features.lags, vectorised=True)
    expected = "if(units_sold % 700 >= 365, units_sold - 365, NULL)"
    assert lagged.filter(f"lag_365 <=> {expected}").count() == 3 * day_tables.BATCH_ROWS


def test_vectorised_stddev_is_numerically_stable_after_spike(spark):
    panel = series(spark, [None, 3.1, 9e15] + [1e6 + 0.1] * 40 + [None] * 9 + [2, 5])
    feature_groups = sales_features.volatility, sales_features.expanding_stats
    actual = with_series_features(panel, *feature_groups, vectorised=True)
    assert_same_rows(actual, with_series_features(panel, *feature_groups))


def test_packed_panel_stats_match_window_functions_for_full_and_partial_series(chain):
    feature_groups = sales_features.volatility, sales_features.expanding_stats
    for packed in (
        chain.sales.pack(),
        chain.sales.followed_by(chain.horizon).join(chain.sales),
    ):
        actual = with_series_features(packed, *feature_groups)
        assert_same_rows(actual, with_series_features(packed.melt(), *feature_groups))
