"""Shared Spark session and test-data location.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from
the TEST_DATA_DIR environment variable; there is no default.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    checkpoints = os.path.join(scratch, "checkpoints")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()
