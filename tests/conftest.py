"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from pedalpost.session import build_session, settings
from tests.messy_data import generate_messy_tables
from tests.support import CLUSTER_LIKE_CONF, write_tables

# The tests run thousands of tiny jobs, for which the optimising JIT compiler never pays off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session configured to expose time zone and locale dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": f"-Duser.language=tr {FAST_STARTUP_JVM_OPTIONS}",
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def cluster(spark):
    """Yield the session configured to partition and join small data as it would large data."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield spark


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
