"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from spotwatt.session import build_local_session
from tests.odd_archive import write_edge_case_archive

# Tests run many small jobs, for which the optimising JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC to expose any session time zone dependency."""
    session = build_local_session(
        cores=8,
        settings={
            "spark.sql.session.timeZone": "Pacific/Marquesas",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return ``TEST_DATA_DIR``, which holds one archive per scale factor. Skip the test if unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_archive(spark, tmp_path_factory):
    """Write an archive of edge-case rows."""
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))
