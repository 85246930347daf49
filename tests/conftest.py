"""Fixtures shared by all tests. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os

import pytest

from halfstar.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

# Spark settings that reduce the overhead of running thousands of tiny jobs.
LIGHTWEIGHT_SETTINGS = {
    "spark.driver.memory": "2g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn400m",
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.compress": "false",
    "spark.shuffle.checksum.enabled": "false",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **LIGHTWEIGHT_SETTINGS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Ensure task metrics are up to date as soon as a job finishes.
        "spark.ui.liveUpdate.period": "0",
    }
    session = build_session(cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def large(spark):
    """Return a session that forces large-table plans by disabling auto-broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "large"])
def either(request):
    """Parametrize a test over the `spark` and `large` sessions."""
    return request.getfixturevalue(request.param)
