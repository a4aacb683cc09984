"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from modelward.streaming.feeds import CLUSTER_STATE_SETTINGS
from modelward.workspace import BLOCK_SETTING, BROADCAST_SETTING
from tests.support.datasets import JobContext, generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with size limits low enough that tiny tables exercise the large-input code paths.

    Its time zone observes daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    settings = {
        **CLUSTER_STATE_SETTINGS,
        BROADCAST_SETTING: 0,
        BLOCK_SETTING: 16 << 10,
        "spark.sql.shuffle.partitions": 4,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        "spark.sql.session.timeZone": "America/New_York",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {name: [] for name in generate_edge_case_tables()},
    )


@pytest.fixture(scope="session", params=["sample", "odd"])
def case(request, spark, cramped, data_root, odd_dir):
    """Return a job context for the sample tables with default limits, or the edge-case tables with low limits."""
    if request.param == "sample":
        return JobContext(spark, str(data_root / "sf0.01"))
    return JobContext(cramped, odd_dir)
