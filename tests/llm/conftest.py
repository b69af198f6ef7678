"""Fixtures that locate the corpus tables and reduce shuffle partitions for small test DataFrames."""

import os
from pathlib import Path

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
