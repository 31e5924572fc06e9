"""Shared Spark session and test data fixtures."""

import os
from contextlib import ExitStack
from functools import partial

import pytest
import support
from odd_tables import write_edge_case_tables

from claimscope.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session configured so that relying on UTC or implicit cross joins fails a test."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.crossJoin.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a small DataFrame from a schema (or table name) and rows."""
    return partial(support.table, spark)


@pytest.fixture(scope="session")
def small_dir():
    """Return the directory of the dataset with the smallest scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Return a directory containing the smallest dataset with edge-case rows added."""
    output_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(small_dir, output_dir)
    return output_dir


@pytest.fixture
def setting(spark):
    """Yield a per-test Spark config setter, for keys the session leaves at their defaults."""
    with ExitStack() as stack:

        def set_conf(key, value):
            spark.conf.set(key, str(value))
            stack.callback(spark.conf.unset, key)

        yield set_conf


@pytest.fixture
def broadcast_limit(setting):
    """Return a setter for the auto broadcast join threshold."""
    return partial(setting, "spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def all_partitions(setting):
    """Disable AQE partition coalescing so small tables are partitioned like large ones."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
