from __future__ import annotations

import pytest

from panelcast.runtime.session import (
    apply_performance_defaults,
    map_concurrently,
    configure_shuffle_partitions,
)
from tests.support import settings

PARTITIONS = "spark.sql.shuffle.partitions"
PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.mark.parametrize(("input_bytes", "partitions"), [(1_000, "3"), (2**34, "1024")])
def test_shuffle_partitions_scale_with_input_size(spark, input_bytes, partitions):
    with settings(spark, {PARTITIONS: None, PARTITION_BYTES: None}):
        configure_shuffle_partitions(spark, input_bytes)
        assert spark.conf.get(PARTITIONS) == partitions


def test_user_config_is_not_overridden(spark):
    user_config = {
        PARTITIONS: "5",
        PARTITION_BYTES: "999",
        "spark.sql.codegen.hugeMethodLimit": "65535",
    }
    with settings(spark, user_config):
        apply_performance_defaults(spark)
        configure_shuffle_partitions(spark, 2**40)
        assert {name: spark.conf.get(name) for name in user_config} == user_config


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [30, 1, 7]) == [
        30,
        1,
        7,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
