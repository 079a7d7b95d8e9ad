"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from fieldlake.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="fieldlake-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session("local[4]", "fieldlake-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_dir(), "odd")
