"""Shared fixtures: one local Spark session for the whole run and the test data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from shoplens.session import LAKE_CONF, build_session


def data_dir(scale: str) -> str:
    """Folder of one data scale under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="shoplens-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shoplens-ckpt-"))
    session.conf.set(LAKE_CONF, tempfile.mkdtemp(prefix="shoplens-lake-"))
    yield session
    session.stop()
