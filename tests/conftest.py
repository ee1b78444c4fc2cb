"""Shared fixtures: one local Spark session and the input folders.

The folder holding the sf0.001, sf0.01 and sf0.1 inputs comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from sectorlake.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[8]", "sectorlake-tests", conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
