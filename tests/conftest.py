"""Shared Spark session and data locations for the tests.

The test tables live under ``$TEST_DATA_DIR/sf0.001``, ``sf0.01`` and
``sf0.1``; the variable must be set.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(DATA_DIR, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tablescope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.tablescope.output.dir", f"{scratch}/out")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.stop()
        session = builder.config("spark.checkpoint.dir", f"{scratch}/checkpoints").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-")
