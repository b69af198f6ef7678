"""Shared fixtures for the Spark session and the test register."""

import os
from pathlib import Path

import pytest

from landweave import build_session
from landweave.settings import Limit
from tests.odd_rows import ODD_ROWS
from tests.register import Register, write_register


def pytest_addoption(parser):
    parser.addoption(
        "--register", help="check the queries on the tables in this folder instead"
    )


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("landweave-tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    """Return the ``--register`` folder if given, otherwise the smallest test dataset plus edge-case rows."""
    base_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    override_dir = request.config.getoption("--register", None)
    return override_dir or write_register(
        tmp_path_factory.mktemp("register"), ODD_ROWS, base_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_register(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def register(data_dir) -> Register:
    return Register(data_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a size limit or Spark option for the duration of the test."""
    original_conf = {}

    def set_option(option: Limit | str, value: object) -> None:
        key = getattr(option, "key", option)
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_option
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
