"""Shared fixtures for the Spark session and test data directories."""

from contextlib import ExitStack

import pytest

from reelrank.plans.settings import session_settings
from reelrank.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import get_test_data_dir, write_data_folder

SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SETTINGS)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins, so small data is planned like large data."""
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def data_folders(tmp_path_factory):
    return {
        "supplied": get_test_data_dir("sf0.001"),
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty"), {}),
    }
