"""Fixtures shared by all tests."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from reelkin.operators import joins
from reelkin.queries.data_folder import DataFolder
from reelkin.session import build_session
from reelkin.sources.files import Location
from tests.odd_tables import write_edge_case_tables

# Test jobs are too short to benefit from the optimizing JIT compiler or a concurrent GC.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xmn768m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "reelkin-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR names no test tables"
    )


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return DataFolder(spark, odd_dir)


@pytest.fixture(scope="session")
def medium(spark, medium_dir):
    return DataFolder(spark, medium_dir)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def stop_before(monkeypatch):
    """Crash a job once, just before it commits a file whose path has the given suffix."""

    def inject_crash(path_suffix):
        original_write_text = Location.write_text
        pending_suffixes = [path_suffix]

        def write_text_or_crash(location, text):
            if pending_suffixes and location.path.endswith(pending_suffixes[0]):
                raise SimulatedCrash(pending_suffixes.pop())
            original_write_text(location, text)

        monkeypatch.setattr(Location, "write_text", write_text_or_crash)
        return pytest.raises(
            (SimulatedCrash, StreamingQueryException), match=path_suffix
        )

    return inject_crash


@pytest.fixture
def salted_joins(monkeypatch):
    """Force every lookup to use the salted join intended for large, skewed inputs."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "UNSALTED_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
