"""Shared fixtures for the Spark session and test data folders."""

import os

import pytest

from creektally.operators import joins
from creektally.session import SETTINGS, build_session
from tests.awkward_data import generate_edge_case_tables
from tests.comparing import settings
from tests.records import write_data_folder
from tests.worked_example import SEASON


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session whose time zone is neither UTC nor the report's; results must not depend on it."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    """A realistic dataset of 1,000 surveys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """A small dataset consisting mostly of edge cases."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """A dataset in which every table is empty."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths: disable auto-broadcast and lower the hot-key threshold."""
    monkeypatch.setattr(joins, "HOT_KEY_MIN_ROWS", 3)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def untuned(spark):
    """Use Spark's default adaptive query execution settings and disable auto-broadcast."""
    defaults = {key: None for key in SETTINGS if key.startswith("spark.sql.adaptive.")}
    with settings(spark, defaults | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def example_folder(tmp_path_factory):
    """An example season with hand-calculated expected results."""
    return write_data_folder(tmp_path_factory.mktemp("example"), **SEASON)
