"""Shared fixtures for the Spark session and test data directories."""

import logging
import os
from pathlib import Path

import pytest

from tests import awkward_data
from tests.support import write_tables
from thriftwatt.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        {
            # Allow two attempts per task so that tests can inject a failure into the first.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Each generated class processes few rows in tests, so the JVM's optimising compiler is not worth its cost.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.log.level": "OFF",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )


@pytest.fixture
def log(caplog):
    """Capture the library's log records at INFO level and above."""
    caplog.set_level(logging.INFO, logger="thriftwatt")
    return caplog


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_data.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
