"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.skip("TEST_DATA_DIR is not set")
    return path


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("tidewater-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
