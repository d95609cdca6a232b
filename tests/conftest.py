"""Shared fixtures: one local Spark session with a private checkpoint folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fleetlake.session import prepare_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetlake-tests-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("fleetlake-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    prepare_session(session)
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test."""
    return tempfile.mkdtemp(prefix="fleetlake-test-", dir="/tmp")


@pytest.fixture(scope="session")
def tables_root():
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]
