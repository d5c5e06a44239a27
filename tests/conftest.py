"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables, write_tables
from tests.support import CLUSTER_LIKE_CONF, session_conf
from tickerloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session with cross joins disabled and a non-UTC time zone to catch time zone bugs."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("tickerloom-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark):
    with session_conf(spark, CLUSTER_LIKE_CONF):
        yield


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    """Input directory, parametrized over the sample and edge-case tables."""
    return request.getfixturevalue(request.param)
