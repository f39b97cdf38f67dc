"""Shared fixtures for the Spark session and the test data folders."""

import os
from pathlib import Path

import pytest

from shelfscope.session import get_spark_session
from tests.support import awkward
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries a failed task once, to mimic a cluster."""
    session = get_spark_session(
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def override_conf(values: dict) -> None:
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the folder of sample tables with a few thousand rows."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write multi-file edge-case tables with nulls, ties, duplicates and extreme values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), files=3, **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write tables that are all empty except for the preset models and cluster requests."""
    seed_tables = {
        name: awkward.tables()[name] for name in ("preset_centres", "cluster_requests")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **seed_tables)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data folders."""
    return request.getfixturevalue(f"{request.param}_dir")
