"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from claimrisk.operators import joins
from claimrisk.operators.learning.classifiers import (
    GradientBoostingLearner,
    RandomForestLearner,
)
from claimrisk.operators.learning.detectors import ModelSettings
from claimrisk.plans.features import provider_features
from claimrisk.runtime.sessions import build_session, derive_session
from tests.odd_tables import write_edge_case_tables
from tests.overlap import is_overlapped, start_concurrent_tests


def pytest_addoption(parser):
    parser.addoption(
        "--full-size",
        action="store_true",
        help="train the classifiers with all their trees",
    )


def pytest_collection_modifyitems(items):
    items.sort(key=is_overlapped)


@pytest.fixture(scope="session", autouse=True)
def overlapped_tests(request):
    pool = start_concurrent_tests(request)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def settings(request) -> ModelSettings:
    full_size = request.config.getoption("--full-size", False)
    return (
        ModelSettings()
        if full_size
        else ModelSettings(
            GradientBoostingLearner(trees=10), RandomForestLearner(trees=40)
        )
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, for which the C2 JIT compiler and large memory pages only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("claimrisk tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded(spark) -> SparkSession:
    """Return a session that simulates cluster scale: no auto-broadcast, no partition coalescing, low hot-key threshold."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        joins.HOT_KEY_ROWS_CONF: "10",
    }
    return derive_session(spark, spark_conf)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def inputs(spark, sample_dir):
    """Return the sample dataset's provider features as a pandas DataFrame indexed by ``provider_id``."""
    return provider_features(spark, sample_dir).toPandas().set_index("provider_id")
