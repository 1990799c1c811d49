"""Check that a skewed join key (a third of all rows) is split across tasks without a broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from panelcast.operators.dimensions import Dimension
from panelcast.operators.joins import BROADCAST_ROWS_SETTING
from panelcast.operators.lookback import with_series_features
from panelcast.operators.sales_features import lags
from tests.support import physical_plan, settings

ROWS = 30_000


@pytest.fixture(autouse=True)
def tiny_thresholds(spark):
    overrides = {
        BROADCAST_ROWS_SETTING: "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def sales(spark):
    return spark.range(ROWS, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 'flagship', string(id % 500)) AS store_id",
        "md5(string(id)) AS product_id",
        "DATE '2024-01-01' + int(id DIV 1000000) AS date",
        "1D AS units_sold",
    )


def assert_complete_and_skew_joined(df):
    assert df.toArrow().num_rows == ROWS
    assert "SortMergeJoin(skew=true)" in physical_plan(df)


def test_dimension_lookup_uses_skew_join_when_followed_by_series_windows(sales):
    regions = sales.select("store_id", lit("Coast").alias("region"))
    stores = Dimension(regions, "store_id", "region")
    assert_complete_and_skew_joined(
        with_series_features(stores.attach_first(sales), lags)
    )
