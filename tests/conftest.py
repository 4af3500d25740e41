"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from coldlane.operators.rows import ROWS_PER_TASK_SETTING
from coldlane.operators.sequences import MIN_SLICE_ROWS_SETTING
from coldlane.session import build_session
from coldlane.sources.container_table import BUCKETS_SETTING
from tests.awkward_fleet import build_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-XX:+UseParallelGC -Dderby.stream.error.file={tmp_dir}/derby.log"
    session = build_session(
        # Retry failed tasks once, since a cluster would also retry them.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{java_options} -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            # An unusual time zone with DST exposes jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Slice even tiny tables, as a high-volume device's readings would be on a cluster.
            MIN_SLICE_ROWS_SETTING: "1",
            BUCKETS_SETTING: "4",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def rows_per_task(spark):
    """Lower the rows-per-task setting so that small test tables span many tasks."""
    spark.conf.set(ROWS_PER_TASK_SETTING, "500")
    yield 500
    spark.conf.unset(ROWS_PER_TASK_SETTING)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
