"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from termclick.llm import near_duplicates
from termclick.operators import components
from termclick.session import builder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        builder("termclick-tests", master="local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="termclick-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """The plans of the tables that near-duplicate detection and graph components store while a test runs."""
    plans, saved = [], components.saved

    def noted(df, name="table"):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df, name)

    for module in (components, near_duplicates):
        monkeypatch.setattr(module, "saved", noted)
    return plans


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
