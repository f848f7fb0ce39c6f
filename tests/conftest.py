from __future__ import annotations

import os
import tempfile

import pytest

from devpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="devpulse-tests-")
    session = build_session(
        "local[4]",
        app_name="devpulse-tests",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": checkpoint, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 (and odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="devpulse-case-")
