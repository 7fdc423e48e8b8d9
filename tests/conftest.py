"""Shared fixtures for the Spark session, source data and warehouse."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from adstrata.session import build_session
from adstrata.sources.tables import Warehouse
from tests.odd_tables import generate_raw_tables
from tests.support import write_raw


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone far from UTC to expose time-zone-dependent results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small set of edge-case rows for every raw table and return the directory."""
    source_dir = tmp_path_factory.mktemp("odd")
    for table, rows in generate_raw_tables().items():
        write_raw(source_dir, table, rows)
    return str(source_dir)


@pytest.fixture
def source(tmp_path: Path) -> str:
    """Return a source path with no tables."""
    return str(tmp_path / "source")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
