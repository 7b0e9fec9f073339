"""Shared fixtures for the Spark session and sample data."""

import os
from pathlib import Path

import pytest

from tests.support import lower_skew_thresholds
from wardlake.session import build_session

# Short tests finish before the optimizing JIT compiler would pay off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Return a function that resolves a sample dataset name, such as ``sf0.01``, to its path."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])

    def get_sample_dir(name: str) -> str:
        if name == "odd" and not (root / name).exists():
            pytest.skip("the optional folder of odd rows is absent")
        return str(root / name)

    return get_sample_dir


@pytest.fixture
def every_key_hot(monkeypatch):
    lower_skew_thresholds(monkeypatch)
