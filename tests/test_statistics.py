"""Tests for distributed ID encoding, top-k ranking and histograms."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from panelcast.keys import SERIES
from panelcast.operators.histogram import histogram
from panelcast.operators.id_codes import IdCodes
from panelcast.operators.ordering import top_k
from tests.support import column, settings


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Disable AQE coalescing so small inputs span multiple partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def measurements(spark):
    return spark.range(40_000).selectExpr(
        "sin(id) * id AS spread",
        "id % 2 AS coin",
        "if(id < 3, id, NULL) AS rare",
        "double(NULL) AS no",
    )


def test_id_codes_follow_byte_order_and_encode_unseen_ids_as_minus_one(spark):
    products = [f"p{i}" for i in range(300)] + ["P1", "é", "～", "\U0001f375", ""]
    encoder = IdCodes.fit(
        spark.createDataFrame([("s", name) for name in products * 2], SERIES)
    )
    input_df = spark.createDataFrame(
        [("s ", name) for name in [*products, "unseen"]], SERIES
    )

    encoded = encoder.encode(input_df).collect()

    expected = {
        name: code for code, name in enumerate(sorted(products, key=str.encode))
    }
    assert {row.product_id: row.product_id_encoded for row in encoded} == expected | {
        "unseen": -1
    }
    assert {row.store_id_encoded for row in encoded} == {-1}


def test_top_k_merges_results_across_partitions(spark):
    df = spark.range(10_000, numPartitions=100).withColumn("odd", col("id") % 2)
    top_rows = top_k(df, ["odd"], [desc("id")], 2).collect()
    assert {row.id: row["rank"] for row in top_rows} == {
        9999: 1,
        9997: 2,
        9998: 1,
        9996: 2,
    }


def test_histogram_keeps_empty_bins_and_centres_constant_values(spark):
    rows = [
        ("spread", 0.0),
        ("spread", 1.0),
        ("spread", 4.0),
        ("flat", 3.0),
        ("flat", None),
    ]
    bins_df = histogram(
        spark.createDataFrame(rows, "name string, x double"), "name", "x", bins=4
    )

    assert column(bins_df.filter("name = 'spread'"), "n", "bin") == [1, 1, 0, 1]
    assert column(bins_df.filter("name = 'flat'"), "n", "bin") == [0, 0, 1, 0]
