"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tabflow.operators.lookup import BROADCAST_BYTES_CONF_KEY
from tabflow.session import build_session, session_settings
from tests.awkward_data import write_edge_case_tables, write_minimal_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow one retry per task, since a cluster would also retry failed tasks.
        master="local[*,2]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a dataset of about 1,800 realistic passengers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset ten times the size of ``small_dir``, for tests that need a larger sample."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory) -> str:
    return write_minimal_tables(tmp_path_factory.mktemp("bare"))


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing so that small tables exercise the large-table code paths."""
    large_table_settings = {
        BROADCAST_BYTES_CONF_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_table_settings):
        yield


@pytest.fixture(params=["small", "awkward_as_if_large", "bare"])
def any_dir(request) -> str:
    """Parametrize a test over the small, edge-case and minimal data directories."""
    dataset_name, _, settings_fixture = request.param.partition("_")
    if settings_fixture:
        request.getfixturevalue(settings_fixture)
    return request.getfixturevalue(f"{dataset_name}_dir")
