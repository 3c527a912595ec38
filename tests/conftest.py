"""Shared fixtures: a local SparkSession and the test input and output directories."""

import os
from pathlib import Path

import pytest

from bridgelens import build_session
from bridgelens.operators import skew
from bridgelens.sources.workspace import Workspace
from tests import awkward
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries failed tasks once, to mimic a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def small_keys_count_as_hot():
    """Lower the hot-key threshold so that small test inputs exercise skew handling."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "_SAMPLE_FRACTION", 1.0)
        patch.setattr(skew, "_ROWS_FOR_ONE_TASK", 50)
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset of about 9,000 transactions."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a 10x larger sample, for evaluating estimates and trained models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small dataset of ties, boundary values, nulls and malformed text; return its path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))
