"""Shared Spark session for the tests: local threads, eight shuffle partitions, no web UI."""

from __future__ import annotations

import tempfile

import pytest

from motionscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="motionscope-tests-", dir="/tmp")
    session = build_session("local[*]", app_name="motionscope-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                   "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A new folder under /tmp for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
