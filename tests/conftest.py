"""Shared fixtures: one local session, the test-data folder from TEST_DATA_DIR, fresh scratch folders."""

import os
import tempfile

import pytest
from pyspark import SparkConf

from quotelake.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8"}
    # Tests run on one machine: give the session a shared folder only when none is set. It cannot be set later.
    if not SparkConf().contains("spark.checkpoint.dir"):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="quotelake-tests-")
    yield build_session("quotelake-tests", master="local[*]", conf=conf)


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture()
def scratch(spark):
    from quotelake.session import fresh_dir
    return fresh_dir(spark, "test")
