"""Shared Spark session and data folders for the tests.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table
folders (and ``odd``, a small copy with nulls, repeats and repeated keys).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers import the package too.
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="stayline-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[4]")
        .appName("stayline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("stayline.store.dir", os.path.join(scratch, "store"))
    yield session
    session.stop()


@pytest.fixture()
def fresh_store(spark, scratch):
    """Point the snapshot store at a new empty folder for one test."""
    previous = spark.conf.get("stayline.store.dir")
    spark.conf.set("stayline.store.dir", tempfile.mkdtemp(prefix="store-", dir=scratch))
    yield
    spark.conf.set("stayline.store.dir", previous)
