"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from skillharbor.advice import overlap, paths
from skillharbor.models import trees
from skillharbor.operators import skew
from skillharbor.session import build_session
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower all size thresholds so that small tables exercise the code paths for large and skewed data."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(skew, "SPREAD_BYTES_PER_CORE", -1)
    monkeypatch.setattr(overlap, "BROADCAST_POSTINGS", -1)
    monkeypatch.setattr(overlap, "TILE_ROWS", 5)
    monkeypatch.setattr(paths, "BROADCAST_ENTRIES", -1)
    monkeypatch.setattr(trees, "BROADCAST_MODEL_BYTES", -1)
    monkeypatch.setattr(trees, "SCORED_ROWS_PER_TASK", 100)
