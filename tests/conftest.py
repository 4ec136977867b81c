"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fareloom.session import build_session
from tests.roughening import write_dirty_tables

pytest.register_assert_rewrite("tests.comparing")

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
)


def get_sample_dir(name: str) -> Path:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Tests run many short jobs that finish before the optimizing JIT compiler would pay off.
    os.environ.setdefault("SPARK_SUBMIT_OPTS", FAST_STARTUP_JVM_OPTIONS)
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of sample tables with extra nulls and duplicates, for end-to-end job tests."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_dirty_tables(get_sample_dir("sf0.01"), tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Directory of the smallest sample dataset, for tests that run a job several times."""
    return str(get_sample_dir("sf0.001"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
