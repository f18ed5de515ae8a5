"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from souk.session import build_session


def data_dir(scale: str) -> str:
    """A table folder below TEST_DATA_DIR: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="souk-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="souk-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
