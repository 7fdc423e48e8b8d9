"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Create a session with broadcasts disabled and Arrow batches small enough to split groups."""
    session = spark.newSession()
    session.conf.set("spark.adstrata.broadcastRows", -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    return session


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Return the directory containing the vocabulary files."""
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "Set TOKENIZER_DIR", pytrace=False
    )


@pytest.fixture
def plan_nodes(monkeypatch, capsys) -> Callable[[DataFrame], set[str]]:
    """Return a function that collects the physical plan operators of a DataFrame.

    Operators from the plans of intermediate Parquet writes are included.
    """
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain("formatted")
        original_write(writer, path)

    def get_plan_nodes(df: DataFrame) -> set[str]:
        df.explain("formatted")
        return set(re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE))

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return get_plan_nodes
