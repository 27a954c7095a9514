"""Shared fixtures for the Spark session and the report test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import hypothesis
import pytest
from pyspark.sql import DataFrame, SparkSession

from rowloom.session import BROADCAST_BUDGET_KEY, get_session
from rowloom.sources.quarantine import QUARANTINE_DIR_KEY
from tests.awkward_tables import write_tables
from tests.support import configured

# Disable deadlines: imports or machine load can slow a first call without violating the property.
hypothesis.settings.register_profile("patient", deadline=None)
hypothesis.settings.load_profile("patient")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks, as a cluster would.
    session = get_session("rowloom-tests", "local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "awkward"])
def filled_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_strategy(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test twice: with the default settings, then with broadcasting disabled."""
    if request.param == "broadcast":
        yield
        return
    request.getfixturevalue("monkeypatch").setattr(
        "rowloom.similarity.blocks.TILE_ROWS", 97
    )
    overrides = {BROADCAST_BUDGET_KEY: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    with configured(spark, overrides):
        yield


@pytest.fixture
def quarantined(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[Callable[[str], DataFrame]]:
    """Yield a function that reads the rows quarantined under a label during the test."""
    root = tmp_path_factory.mktemp("quarantine")
    with configured(spark, {QUARANTINE_DIR_KEY: str(root)}):
        yield lambda label: spark.read.parquet(
            f"{root}/{label}", recursiveFileLookup=True
        )
