from __future__ import annotations

import os

import pytest

from panelcast.runtime.session import build_session
from panelcast.sources.retail import RetailData
from tests.chain import write_chain


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("panelcast tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the directory containing the shared sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def chain_folder(tmp_path_factory) -> str:
    """Write a small synthetic retail dataset with edge-case rows and return its directory."""
    return write_chain(tmp_path_factory.mktemp("chain"))


@pytest.fixture
def chain(spark, chain_folder) -> RetailData:
    return RetailData(spark, chain_folder)
