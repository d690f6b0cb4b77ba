"""Shared fixtures for the Spark session and the input table directories."""

import os
from pathlib import Path

import pytest

from casemart.session import start_session
from casemart.storage.namespace import Namespace
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import CATEGORY_LIST, entries, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a session in a time zone with daylight saving; results must not depend on the zone."""
    session = start_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return input directories: generated data at three scales, edge cases, and empty tables."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(root / "sf0.001"),
        "medium": str(root / "sf0.01"),
        "large": str(root / "sf0.1"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Namespace:
    return Namespace(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def category_map(spark):
    return entries(spark, *CATEGORY_LIST)
