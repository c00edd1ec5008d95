import os
from contextlib import ExitStack

import pytest

from filmloom.session import build_session
from tests.odd_tables import build_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession, in a time zone with daylight saving to catch UTC assumptions."""
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty("derby.stream.error.file", str(derby_log))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample source tables covering several hundred movies."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small source tables containing edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty source tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Override Spark session configs for the duration of one test."""
    with ExitStack() as stack:

        def set_conf(overrides):
            for key, value in overrides.items():
                stack.callback(spark.conf.set, key, spark.conf.get(key))
                spark.conf.set(key, value)

        yield set_conf


@pytest.fixture
def without_broadcasts(settings):
    """Disable automatic broadcast joins to mimic cluster-scale tables too large to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
